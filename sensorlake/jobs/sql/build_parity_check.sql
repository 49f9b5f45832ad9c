-- include: previous_state
, lookback AS (SELECT coalesce(max(detected_at) - INTERVAL 2 DAY, TIMESTAMP '1900-01-01 00:00:00') AS floor FROM p_sensor),
batch AS (SELECT * FROM sensor WHERE detected_at >= (SELECT floor FROM lookback)),
incremental AS (
    SELECT * FROM batch
    UNION ALL
    SELECT * FROM p_sensor WHERE detection_id NOT IN (SELECT detection_id FROM batch)
)
SELECT 'full' AS side, * FROM (SELECT * FROM sensor EXCEPT ALL SELECT * FROM incremental)
UNION ALL
SELECT 'incremental' AS side, * FROM (SELECT * FROM incremental EXCEPT ALL SELECT * FROM sensor)
