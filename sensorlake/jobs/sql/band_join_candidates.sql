, lefts AS (SELECT DISTINCT detection_id, detected_at_utc, station_id FROM clean WHERE detected_at_utc IS NOT NULL)
SELECT l.detection_id, r.recorded_at_utc, epoch_us(r.recorded_at_utc) - epoch_us(l.detected_at_utc) AS offset_us
FROM lefts l LEFT JOIN tel r ON r.station_id = l.station_id
 AND abs(epoch_us(r.recorded_at_utc) - epoch_us(l.detected_at_utc)) <= 900000000
