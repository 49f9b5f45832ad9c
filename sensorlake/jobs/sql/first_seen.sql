SELECT scientific_name, min(detected_at) AS first_detected_at FROM fact GROUP BY scientific_name
