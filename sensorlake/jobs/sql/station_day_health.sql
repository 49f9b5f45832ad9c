, d AS (SELECT station_id, CAST(detected_at AS DATE) AS local_date, count(*) AS detections,
               count(*) FILTER (WHERE enclosure_temp_f IS NOT NULL) AS with_temperature FROM sensor GROUP BY 1, 2),
r AS (SELECT station_id, CAST(timezone('America/Chicago', timezone('UTC', recorded_at_utc)) AS DATE) AS local_date,
             count(*) AS readings FROM tel GROUP BY 1, 2)
SELECT coalesce(d.station_id, r.station_id) AS station_id, coalesce(d.local_date, r.local_date) AS local_date,
       coalesce(d.detections, 0) AS detections, coalesce(d.with_temperature, 0) AS with_temperature,
       coalesce(r.readings, 0) AS readings,
       CAST(12 * (epoch(timezone('America/Chicago', CAST(coalesce(d.local_date, r.local_date) + 1 AS TIMESTAMP)))
                  - epoch(timezone('America/Chicago', CAST(coalesce(d.local_date, r.local_date) AS TIMESTAMP)))) / 3600
            AS INTEGER) AS expected_readings
FROM d FULL OUTER JOIN r ON d.station_id = r.station_id AND d.local_date = r.local_date
