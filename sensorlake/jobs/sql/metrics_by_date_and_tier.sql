SELECT CAST(detected_at AS DATE) AS detection_date, confidence_tier,
       count(*) AS detection_count,
       count(DISTINCT common_name) AS distinct_species,
       count(*) FILTER (WHERE confidence_tier = 'High') / count(*) AS high_confidence_rate,
       avg(confidence_score) AS avg_confidence,
       avg(enclosure_temp_f) AS avg_enclosure_temp_f
FROM sensor
GROUP BY CAST(detected_at AS DATE), confidence_tier
