, d AS (SELECT coalesce(s.id, t.id) AS id,
       CASE WHEN t.id IS NULL THEN 'insert' WHEN s.id IS NULL THEN 'delete'
            WHEN s.label_id IS NOT DISTINCT FROM t.label_id AND s.detected_at IS NOT DISTINCT FROM t.detected_at
             AND s.confidence IS NOT DISTINCT FROM t.confidence AND s.latitude IS NOT DISTINCT FROM t.latitude
             AND s.longitude IS NOT DISTINCT FROM t.longitude AND s.clip_name IS NOT DISTINCT FROM t.clip_name
             AND s.processing_time_ms IS NOT DISTINCT FROM t.processing_time_ms
             AND s.unlikely IS NOT DISTINCT FROM t.unlikely AND s.station_id IS NOT DISTINCT FROM t.station_id
            THEN 'unchanged' ELSE 'update' END AS change
FROM bronze s FULL OUTER JOIN bronze_detections t ON s.id = t.id)
SELECT count(*) FILTER (WHERE change <> 'delete') AS source_rows, count(*) FILTER (WHERE change <> 'insert') AS rows_before,
       count(*) FILTER (WHERE change = 'insert') AS inserted, count(*) FILTER (WHERE change = 'update') AS updated,
       count(*) FILTER (WHERE change = 'delete') AS deleted
FROM d
