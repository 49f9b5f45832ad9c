, r AS (SELECT DISTINCT station_id, recorded_at_utc FROM tel),
p AS (SELECT station_id, lag(recorded_at_utc) OVER (PARTITION BY station_id ORDER BY recorded_at_utc) AS a,
             recorded_at_utc AS b FROM r),
gaps AS (SELECT * FROM p WHERE a IS NOT NULL AND epoch_us(b) - epoch_us(a) > 900000000),
heard AS (SELECT station_id, make_timestamp(detected_at * 1000000) AS t FROM bronze)
SELECT g.station_id, g.a AS gap_start, g.b AS gap_end,
       CAST(round((epoch_us(g.b) - epoch_us(g.a)) / 300000000.0) - 1 AS BIGINT) AS missing_readings,
       count(h.t) AS detections, min(h.t) AS first_heard, max(h.t) AS last_heard
FROM gaps g LEFT JOIN heard h ON h.station_id = g.station_id AND h.t > g.a AND h.t < g.b
GROUP BY g.station_id, g.a, g.b
