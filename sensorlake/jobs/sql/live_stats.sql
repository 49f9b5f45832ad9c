SELECT (SELECT count(*) FROM fact) AS detections, (SELECT count(DISTINCT common_name) FROM fact) AS species,
       (SELECT max(detected_at) FROM fact) AS latest_detection, (SELECT count(*) FROM tel) AS telemetry_readings,
       (SELECT max(recorded_at_utc) FROM tel) AS latest_reading_utc
