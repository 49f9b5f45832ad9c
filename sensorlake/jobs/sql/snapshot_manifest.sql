-- standalone
SELECT path, length AS size_bytes, timezone('UTC', modificationTime) AS modified_at,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2026-12-01 00:00:00+00') - epoch_us(modificationTime)) / 1000000) AS BIGINT) AS age_seconds,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2026-12-01 00:00:00+00') - epoch_us(modificationTime)) / 1000000) AS BIGINT) > 900 AS stale
FROM snapshot_files
