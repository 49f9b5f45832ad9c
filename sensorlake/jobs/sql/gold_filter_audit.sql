SELECT CASE WHEN confidence_score IS NULL THEN 'null_confidence'
            WHEN confidence_score < 0.30 THEN 'low_confidence'
            WHEN is_unlikely IS NULL OR is_unlikely <> 0 THEN 'unlikely'
            WHEN detected_at_utc IS NULL THEN 'null_time'
            WHEN CAST(detected_at_utc AS DATE) IN (DATE '2026-08-16', DATE '2026-08-17') THEN 'excluded_date'
            ELSE 'kept' END AS reason,
       count(*) AS row_count
FROM clean GROUP BY 1
