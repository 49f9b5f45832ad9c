SELECT detection_id, count(*) AS occurrences FROM fact WHERE detection_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
