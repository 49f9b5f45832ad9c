SELECT row_number() OVER (ORDER BY detected_at DESC, detection_id ASC, common_name ASC NULLS LAST) AS position,
       strftime(detected_at, '%Y-%m-%d %I:%M:%S %p') AS log_time, common_name, scientific_name, confidence_tier,
       detection_id
FROM fact
