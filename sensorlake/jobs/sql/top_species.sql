SELECT CAST(row_number() OVER (ORDER BY detections DESC, common_name ASC NULLS LAST) AS INTEGER) AS rank,
       common_name AS species, detections
FROM (SELECT common_name, count(*) AS detections FROM fact GROUP BY common_name)
QUALIFY rank <= 15
