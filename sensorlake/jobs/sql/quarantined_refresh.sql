, judged AS (
    SELECT *, CASE WHEN detected_at_utc IS NULL THEN 'null_time' WHEN common_name IS NULL THEN 'no_name'
                   WHEN NOT (confidence_score BETWEEN 0 AND 1) THEN 'confidence_range' END AS fault
    FROM staged),
placed AS (SELECT *, row_number() OVER (PARTITION BY raw_id, fault IS NULL ORDER BY common_name) AS place FROM judged),
reasons AS (SELECT *, coalesce(fault, CASE WHEN place > 1 THEN 'extra_name' ELSE 'passed' END) AS outcome FROM placed),
readings AS (
    SELECT *, CASE WHEN NOT regexp_matches(recorded_at, '([+-]\d\d:\d\d|Z)$') THEN 'bad_time'
                   WHEN temperature_c IS NULL THEN 'null_temperature' ELSE 'passed' END AS outcome FROM tel_bronze),
gold AS (
    SELECT *, timezone('America/Chicago', timezone('UTC', detected_at_utc)) AS detected_at,
           trim(lower(scientific_name), ' ') AS name
    FROM reasons WHERE outcome = 'passed' AND confidence_score >= 0.30 AND is_unlikely = 0
      AND CAST(detected_at_utc AS DATE) NOT IN (DATE '2026-08-16', DATE '2026-08-17')),
firsts AS (SELECT name, min(detected_at) AS t FROM gold GROUP BY name)
SELECT 'detections' AS table_name, outcome, count(*) AS row_count FROM reasons GROUP BY outcome
UNION ALL SELECT 'telemetry', outcome, count(*) FROM readings GROUP BY outcome
UNION ALL SELECT 'detection_fact', 'published', count(*) FROM gold
UNION ALL SELECT 'sensor_fact', 'published', count(*) FROM gold
UNION ALL SELECT 'daily_alerts', 'published', count(*) FROM gold JOIN firsts USING (name)
    WHERE detected_at = t AND confidence_score >= 0.70 AND detected_at >= TIMESTAMP '2026-11-29 18:00:00'
