, shifts AS (SELECT unnest([-6, -5, -1, 0, 1, 5, 6]) AS shift_hours),
checked AS (
    SELECT s.detection_id, s.station_id, s.enclosure_temp_f AS matched_f, o.detected_at_utc
    FROM sensor s JOIN one_per_id o USING (detection_id)
    WHERE s.enclosure_temp_f IS NOT NULL
),
probes AS (
    SELECT c.*, x.shift_hours, c.detected_at_utc + x.shift_hours * INTERVAL 1 HOUR AS probe FROM checked c, shifts x
),
near AS (
    SELECT p.detection_id, p.shift_hours, r.enclosure_temp_f,
           row_number() OVER (PARTITION BY p.detection_id, p.shift_hours
                              ORDER BY abs(epoch_us(r.recorded_at_utc) - epoch_us(p.probe)), r.recorded_at_utc,
                                       r.enclosure_temp_f NULLS FIRST, r.enclosure_humidity_pct NULLS FIRST,
                                       r.pressure_hpa NULLS FIRST) AS rn
    FROM probes p JOIN tel r ON r.station_id = p.station_id
     AND abs(epoch_us(r.recorded_at_utc) - epoch_us(p.probe)) <= 900000000
),
agree AS (
    SELECT p.shift_hours, count(*) AS rows_checked,
           count(*) FILTER (WHERE n.enclosure_temp_f = p.matched_f) AS agreeing
    FROM probes p LEFT JOIN near n ON n.detection_id = p.detection_id AND n.shift_hours = p.shift_hours AND n.rn = 1
    GROUP BY p.shift_hours
)
SELECT CAST(x.shift_hours AS INTEGER) AS shift_hours, coalesce(a.rows_checked, 0) AS rows_checked,
       coalesce(a.agreeing, 0) AS agreeing, a.agreeing / a.rows_checked AS agreement
FROM shifts x LEFT JOIN agree a USING (shift_hours)
