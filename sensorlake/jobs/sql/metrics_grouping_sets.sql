, m AS (
    SELECT CAST(detected_at AS DATE) AS detection_date, * EXCLUDE (detected_at) FROM sensor
)
SELECT 'date_tier' AS grain, detection_date, confidence_tier, count(*) AS detection_count,
       count(DISTINCT common_name) AS distinct_species,
       count(*) FILTER (WHERE confidence_tier = 'High') / count(*) AS high_confidence_rate,
       avg(confidence_score) AS avg_confidence, avg(enclosure_temp_f) AS avg_enclosure_temp_f
FROM m GROUP BY detection_date, confidence_tier
UNION ALL
SELECT 'date', detection_date, NULL, count(*), count(DISTINCT common_name),
       count(*) FILTER (WHERE confidence_tier = 'High') / count(*), avg(confidence_score), avg(enclosure_temp_f)
FROM m GROUP BY detection_date
UNION ALL
SELECT 'total', NULL, NULL, count(*), count(DISTINCT common_name),
       count(*) FILTER (WHERE confidence_tier = 'High') / count(*), avg(confidence_score), avg(enclosure_temp_f)
FROM m
