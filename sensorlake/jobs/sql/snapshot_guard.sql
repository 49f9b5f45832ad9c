SELECT (SELECT count(DISTINCT id) FROM detections) AS source_rows, (SELECT count(*) FROM bronze_detections) AS target_rows,
       (SELECT count(DISTINCT id) FROM detections) > 0
       AND (SELECT count(DISTINCT id) FROM detections) >= 0.9 * (SELECT count(*) FROM bronze_detections) AS passed
