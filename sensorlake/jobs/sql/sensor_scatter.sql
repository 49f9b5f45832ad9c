SELECT detection_id, enclosure_temp_f, enclosure_humidity_pct, common_name, detected_at
FROM sensor WHERE enclosure_temp_f IS NOT NULL AND common_name IS NOT NULL
