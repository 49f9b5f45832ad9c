-- include: previous_state
, lookback AS (SELECT coalesce(max(detected_at) - INTERVAL 2 DAY, TIMESTAMP '1900-01-01 00:00:00') AS floor FROM p_sensor)
SELECT detection_id, detected_at FROM fact WHERE detected_at >= (SELECT floor FROM lookback)
