SELECT 'labels' AS table_name, (SELECT count(*) FROM species_labels) AS row_count
UNION ALL
SELECT 'taxonomy', (SELECT count(*) FROM tax)
