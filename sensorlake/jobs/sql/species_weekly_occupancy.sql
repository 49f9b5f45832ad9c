, heard AS (SELECT *, CAST(date_trunc('week', detected_at) AS DATE) AS week_start FROM fact),
active AS (
    SELECT week_start, count(DISTINCT station_id) AS stations_active FROM (
        SELECT week_start, station_id FROM heard UNION ALL
        SELECT CAST(date_trunc('week', timezone('America/Chicago', timezone('UTC', recorded_at_utc))) AS DATE), station_id FROM tel)
    GROUP BY week_start),
names AS (SELECT DISTINCT scientific_name FROM fact WHERE scientific_name IS NOT NULL)
SELECT n.scientific_name, a.week_start, a.stations_active, count(DISTINCT h.station_id) AS stations_heard,
       count(DISTINCT h.station_id) / a.stations_active AS occupancy, count(DISTINCT h.detection_id) AS detections
FROM names n CROSS JOIN active a LEFT JOIN heard h ON h.scientific_name = n.scientific_name AND h.week_start = a.week_start
GROUP BY n.scientific_name, a.week_start, a.stations_active
