, r AS (SELECT DISTINCT station_id, recorded_at_utc FROM tel),
p AS (SELECT station_id, lag(recorded_at_utc) OVER (PARTITION BY station_id ORDER BY recorded_at_utc) AS a,
             recorded_at_utc AS b FROM r)
SELECT station_id, a AS gap_start, b AS gap_end,
       CAST(round((epoch_us(b) - epoch_us(a)) / 300000000.0) - 1 AS BIGINT) AS missing_readings
FROM p WHERE a IS NOT NULL AND epoch_us(b) - epoch_us(a) > 900000000
