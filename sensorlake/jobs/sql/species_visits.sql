, named AS (SELECT * FROM one_per_id WHERE scientific_name IS NOT NULL),
marked AS (SELECT *, coalesce(detected_at_utc - lag(detected_at_utc) OVER w > INTERVAL 10 MINUTE, true) AS starts
           FROM named WINDOW w AS (PARTITION BY station_id, scientific_name ORDER BY detected_at_utc, detection_id)),
numbered AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (
                 PARTITION BY station_id, scientific_name ORDER BY detected_at_utc, detection_id ROWS UNBOUNDED PRECEDING) AS visit
             FROM marked)
SELECT station_id, scientific_name, min(detected_at_utc) AS started_at_utc, max(detected_at_utc) AS ended_at_utc,
       count(*) AS detections, max(confidence_score) AS best_confidence
FROM numbered GROUP BY station_id, scientific_name, visit
