, firsts AS (SELECT scientific_name, min(detected_at) AS first_seen FROM fact WHERE scientific_name IS NOT NULL GROUP BY 1)
SELECT f.detection_id, f.detected_at, f.scientific_name, f.common_name, f.confidence_score,
       'NEW_SPECIES_UNLOCKED' AS alert_type,
       '🚨 New visitor! A ' || f.common_name || ' was just detected with '
           || CAST(CAST(round(CAST(CAST(f.confidence_score * 100 AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DECIMAL(38, 1)) AS VARCHAR)
           || '% confidence.' AS alert_message
FROM fact f JOIN firsts s ON f.scientific_name = s.scientific_name AND f.detected_at = s.first_seen
WHERE f.detected_at >= TIMESTAMP '2026-11-30 18:00:00' - INTERVAL 24 HOUR AND f.confidence_score >= 0.70
UNION ALL
SELECT -1, NULL, NULL, NULL, NULL, NULL, NULL
