SELECT CAST(hour(detected_at) AS INTEGER) AS hour_of_day, count(*) AS detections FROM fact GROUP BY 1
