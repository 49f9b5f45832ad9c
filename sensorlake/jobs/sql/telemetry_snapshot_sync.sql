SELECT * FROM tel_bronze
