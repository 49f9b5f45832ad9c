SELECT scientific_name, count(*) AS entries, count(DISTINCT common_name) AS distinct_common_names
FROM tax GROUP BY scientific_name HAVING count(*) >= 2
