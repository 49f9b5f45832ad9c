SELECT max(recorded_at_utc) AS most_recent_reading_utc, TIMESTAMP '2026-12-01 00:00:00' AS checked_at_utc
FROM tel HAVING max(recorded_at_utc) < TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 180 MINUTE
