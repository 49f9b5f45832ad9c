-- include: previous_state
, lookback AS (SELECT coalesce(max(detected_at) - INTERVAL 2 DAY, TIMESTAMP '1900-01-01 00:00:00') AS floor FROM p_sensor),
batch AS (SELECT * FROM sensor WHERE detected_at >= (SELECT floor FROM lookback)),
incremental AS (
    SELECT * FROM batch
    UNION ALL
    SELECT * FROM p_sensor WHERE detection_id NOT IN (SELECT detection_id FROM batch)
),
firsts AS (SELECT scientific_name, min(detected_at) AS first_seen FROM fact WHERE scientific_name IS NOT NULL GROUP BY 1),
alerts AS (
    SELECT f.detection_id, f.confidence_score
    FROM fact f JOIN firsts s ON f.scientific_name = s.scientific_name AND f.detected_at = s.first_seen
    WHERE f.detected_at >= TIMESTAMP '2026-11-30 18:00:00' - INTERVAL 24 HOUR AND f.confidence_score >= 0.70
)
SELECT 'nn:staged_detections.raw_id' AS check_name, (SELECT count(*) FROM staged WHERE raw_id IS NULL) AS failures
UNION ALL SELECT 'nn:staged_detections.detected_at_utc', (SELECT count(*) FROM staged WHERE detected_at_utc IS NULL)
UNION ALL SELECT 'nn:staged_detections.common_name', (SELECT count(*) FROM staged WHERE common_name IS NULL)
UNION ALL SELECT 'uq:staged_detections.raw_id',
    (SELECT count(*) FROM (SELECT raw_id FROM staged WHERE raw_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'nn:staged_telemetry.recorded_at_utc', (SELECT count(*) FROM tel WHERE recorded_at_utc IS NULL)
UNION ALL SELECT 'nn:staged_telemetry.enclosure_temp_f', (SELECT count(*) FROM tel WHERE enclosure_temp_f IS NULL)
UNION ALL SELECT 'fresh:staged_telemetry.recorded_at_utc',
    (SELECT CASE WHEN max(recorded_at_utc) < TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 180 MINUTE THEN 1 ELSE 0 END FROM tel)
UNION ALL SELECT 'nn:clean_detections.detection_id', (SELECT count(*) FROM clean WHERE detection_id IS NULL)
UNION ALL SELECT 'nn:clean_detections.detected_at_utc', (SELECT count(*) FROM clean WHERE detected_at_utc IS NULL)
UNION ALL SELECT 'nn:clean_detections.scientific_name', (SELECT count(*) FROM clean WHERE scientific_name IS NULL)
UNION ALL SELECT 'uq:clean_detections.detection_id',
    (SELECT count(*) FROM (SELECT detection_id FROM clean WHERE detection_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'nn:clean_telemetry.recorded_at_utc', (SELECT count(*) FROM tel WHERE recorded_at_utc IS NULL)
UNION ALL SELECT 'nn:detection_fact.detection_id', (SELECT count(*) FROM fact WHERE detection_id IS NULL)
UNION ALL SELECT 'nn:detection_fact.confidence_score', (SELECT count(*) FROM fact WHERE confidence_score IS NULL)
UNION ALL SELECT 'nn:detection_fact.confidence_tier', (SELECT count(*) FROM fact WHERE confidence_tier IS NULL)
UNION ALL SELECT 'uq:detection_fact.detection_id',
    (SELECT count(*) FROM (SELECT detection_id FROM fact WHERE detection_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'acc:detection_fact.confidence_tier',
    (SELECT count(*) FROM fact WHERE confidence_tier NOT IN ('High', 'Medium', 'Low'))
UNION ALL SELECT 'rng:detection_fact.confidence_score',
    (SELECT count(*) FROM fact WHERE confidence_score < 0 OR confidence_score > 1)
UNION ALL SELECT 'nn:sensor_fact.detection_id', (SELECT count(*) FROM incremental WHERE detection_id IS NULL)
UNION ALL SELECT 'nn:sensor_fact.detected_at', (SELECT count(*) FROM incremental WHERE detected_at IS NULL)
UNION ALL SELECT 'nn:sensor_fact.common_name', (SELECT count(*) FROM incremental WHERE common_name IS NULL)
UNION ALL SELECT 'nn:sensor_fact.confidence_tier', (SELECT count(*) FROM incremental WHERE confidence_tier IS NULL)
UNION ALL SELECT 'uq:sensor_fact.detection_id',
    (SELECT count(*) FROM (SELECT detection_id FROM incremental WHERE detection_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'acc:sensor_fact.confidence_tier',
    (SELECT count(*) FROM incremental WHERE confidence_tier NOT IN ('High', 'Medium', 'Low'))
UNION ALL SELECT 'rel:sensor_fact.detection_id',
    (SELECT count(*) FROM incremental WHERE detection_id IS NOT NULL
        AND detection_id NOT IN (SELECT detection_id FROM fact WHERE detection_id IS NOT NULL))
UNION ALL SELECT 'nn:daily_alerts.detection_id', (SELECT count(*) FROM alerts WHERE detection_id IS NULL)
UNION ALL SELECT 'nn:daily_alerts.confidence_score', (SELECT count(*) FROM alerts WHERE confidence_score IS NULL)
UNION ALL SELECT 'uq:daily_alerts.detection_id',
    (SELECT count(*) FROM (SELECT detection_id FROM alerts WHERE detection_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'tz:session.zone', 0
