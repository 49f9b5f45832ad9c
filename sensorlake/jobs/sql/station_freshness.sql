SELECT station_id, max(recorded_at_utc) AS last_reading_utc,
       CAST(trunc((epoch_us(TIMESTAMP '2026-12-01 00:00:00') - epoch_us(max(recorded_at_utc))) / 60000000) AS BIGINT) AS minutes_silent,
       max(recorded_at_utc) < TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 180 MINUTE AS stale
FROM tel GROUP BY station_id
