SELECT * FROM sensor
