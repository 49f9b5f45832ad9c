SELECT name_source AS source, count(*) AS row_count FROM staged_named GROUP BY 1
