, daily AS (
    SELECT common_name AS species, CAST(detected_at AS DATE) AS detection_date, count(*) AS detections
    FROM fact GROUP BY 1, 2
)
SELECT a.species, a.detection_date, a.detections,
       (SELECT sum(b.detections) FROM daily b
        WHERE b.species IS NOT DISTINCT FROM a.species
          AND b.detection_date BETWEEN a.detection_date - INTERVAL 6 DAY AND a.detection_date) / 7.0::DOUBLE
           AS trailing_7d_avg
FROM daily a
