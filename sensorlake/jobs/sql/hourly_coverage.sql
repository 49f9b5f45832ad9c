, r AS (SELECT DISTINCT station_id, recorded_at_utc FROM tel),
c AS (SELECT station_id, date_trunc('hour', recorded_at_utc) AS hour_start, count(*) AS readings FROM r GROUP BY 1, 2),
span AS (SELECT station_id, min(hour_start) AS lo, max(hour_start) AS hi FROM c GROUP BY 1),
cal AS (SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM span)
SELECT cal.station_id, cal.hour_start, coalesce(c.readings, 0) AS readings, 12 AS expected,
       CAST(coalesce(c.readings, 0) AS DOUBLE) / 12 AS coverage
FROM cal LEFT JOIN c USING (station_id, hour_start)
