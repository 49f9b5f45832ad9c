SELECT CAST(detected_at AS DATE) AS detection_date, count(*) AS row_count FROM fact GROUP BY 1
