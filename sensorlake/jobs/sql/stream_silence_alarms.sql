-- standalone
WITH signals AS (
    SELECT station_id, make_timestamp(detected_at * 1000000) AS t FROM detections WHERE detected_at IS NOT NULL
    UNION SELECT station_id, timezone('UTC', CAST(recorded_at AS TIMESTAMPTZ)) FROM raw_telemetry),
pairs AS (SELECT station_id, t, lead(t) OVER (PARTITION BY station_id ORDER BY t) AS next_t FROM signals)
SELECT station_id, t AS silent_since, t + INTERVAL 30 MINUTE AS raised_at, next_t AS resolved_at
FROM pairs WHERE coalesce(next_t, TIMESTAMP '2026-12-01 00:00:00') - t > INTERVAL 30 MINUTE
