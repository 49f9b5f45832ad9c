SELECT DISTINCT common_name FROM sensor WHERE enclosure_temp_f IS NOT NULL
