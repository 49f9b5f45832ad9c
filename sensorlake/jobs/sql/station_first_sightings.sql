SELECT station_id, scientific_name, min(detected_at) AS first_detected_at, max(detected_at) AS last_detected_at,
       count(*) AS detections
FROM fact GROUP BY station_id, scientific_name
