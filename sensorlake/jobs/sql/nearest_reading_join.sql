, lefts AS (SELECT DISTINCT detection_id, detected_at_utc, station_id FROM clean WHERE detected_at_utc IS NOT NULL),
c AS (
    SELECT l.detection_id, r.recorded_at_utc, abs(epoch_us(r.recorded_at_utc) - epoch_us(l.detected_at_utc)) AS d,
           row_number() OVER (PARTITION BY l.detection_id, l.detected_at_utc, l.station_id
                              ORDER BY abs(epoch_us(r.recorded_at_utc) - epoch_us(l.detected_at_utc)), r.recorded_at_utc) AS rn
    FROM lefts l JOIN tel r ON r.station_id = l.station_id
     AND abs(epoch_us(r.recorded_at_utc) - epoch_us(l.detected_at_utc)) <= 900000000
)
SELECT l.detection_id, c.recorded_at_utc, c.d AS distance_us
FROM lefts l LEFT JOIN c ON c.detection_id = l.detection_id AND c.rn = 1
