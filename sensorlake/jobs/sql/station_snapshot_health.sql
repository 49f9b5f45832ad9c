-- standalone
WITH f AS (
    SELECT path, length, modificationTime, content,
           TRY_CAST(regexp_extract(path, 'station-(\d+)/', 1) AS BIGINT) AS station_id,
           string_split(path, '/')[-3] AS folder, string_split(path, '/')[-2] AS database,
           CAST(trunc((epoch_us(TIMESTAMPTZ '2026-12-01 00:00:00+00') - epoch_us(modificationTime)) / 1000000) AS BIGINT) AS age_seconds,
           octet_length(content) AS have,
           substr(hex(content), 1, 32) = '53514C69746520666F726D6174203300' AS magic_ok,
           CASE WHEN octet_length(content) >= 100 THEN
               CASE WHEN ('0x' || substr(hex(content), 33, 4))::INTEGER = 1 THEN 65536
                    ELSE ('0x' || substr(hex(content), 33, 4))::INTEGER END END AS page_size,
           CASE WHEN octet_length(content) >= 100 THEN ('0x' || substr(hex(content), 57, 8))::BIGINT END AS page_count,
           CASE WHEN octet_length(content) >= 100 THEN ('0x' || substr(hex(content), 113, 8))::BIGINT END AS encoding
    FROM snapshot_files
),
g AS (
    SELECT *,
           CASE WHEN length = 0 THEN 'empty'
                WHEN (have < 100 OR length < 100)
                     AND CASE WHEN have >= 16 THEN magic_ok
                              ELSE starts_with('53514C69746520666F726D6174203300', hex(content)) END THEN 'truncated'
                WHEN have < 100 OR length < 100 OR NOT magic_ok
                     OR page_size NOT IN (512, 1024, 2048, 4096, 8192, 16384, 32768, 65536)
                     OR encoding NOT IN (0, 1, 2, 3) THEN 'not_a_database'
                WHEN length % page_size <> 0 OR (page_count > 0 AND length < page_count * page_size) THEN 'truncated'
                WHEN page_count = 1 THEN 'no_tables'
                ELSE 'checked' END AS reason
    FROM f
)
SELECT station_id, folder, database, count(*) AS files,
       count(*) FILTER (WHERE reason = 'checked') AS usable_files,
       count(*) FILTER (WHERE reason = 'empty') AS empty_files,
       count(*) FILTER (WHERE reason = 'truncated') AS truncated_files,
       count(*) FILTER (WHERE reason = 'not_a_database') AS corrupt_files,
       timezone('UTC', max(modificationTime) FILTER (WHERE reason = 'checked')) AS newest_usable_at,
       min(age_seconds) FILTER (WHERE reason = 'checked') AS newest_usable_age_seconds
FROM g GROUP BY 1, 2, 3
