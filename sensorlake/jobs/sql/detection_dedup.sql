SELECT * FROM bronze
