SELECT 'detections' AS table_name, (SELECT count(*) FROM detections) AS row_count
UNION ALL SELECT 'labels', (SELECT count(*) FROM species_labels)
UNION ALL SELECT 'raw_telemetry', (SELECT count(*) FROM raw_telemetry)
UNION ALL SELECT 'taxonomy', (SELECT count(*) FROM tax)
