, top AS (
    SELECT common_name FROM (SELECT common_name, count(*) AS n FROM fact GROUP BY common_name)
    ORDER BY n DESC, common_name ASC NULLS LAST LIMIT 10
)
SELECT common_name AS species, lpad(CAST(hour(detected_at) AS VARCHAR), 2, '0') AS hour_of_day, count(*) AS detections
FROM fact WHERE common_name IN (SELECT common_name FROM top WHERE common_name IS NOT NULL)
GROUP BY 1, 2
