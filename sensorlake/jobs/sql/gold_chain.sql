-- Shared layers (DuckDB): bronze state, staged, silver and gold tables, sensor fact.
-- The raw tables are views named detections, bronze_detections, raw_telemetry,
-- species_labels, taxonomy_feed and species_common_names; the view fallback_names gives the name
-- of each label that neither list knows (label_id, fallback_name).
WITH
bronze AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY label_id NULLS FIRST, detected_at NULLS FIRST, confidence NULLS FIRST,
                     latitude NULLS FIRST, longitude NULLS FIRST, clip_name NULLS FIRST,
                     processing_time_ms NULLS FIRST, unlikely NULLS FIRST, station_id NULLS FIRST) AS rn
        FROM detections WHERE id IS NOT NULL)
    WHERE rn = 1
),
tax AS (
    SELECT * FROM (
        SELECT lower(regexp_replace(sciName, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS scientific_name,
               regexp_replace(comName, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS common_name
        FROM taxonomy_feed)
    WHERE scientific_name IS NOT NULL AND scientific_name <> '' AND common_name IS NOT NULL AND common_name <> ''
),
staged_named AS (
    SELECT b.id AS raw_id,
           make_timestamp(b.detected_at * 1000000) AS detected_at_utc,
           l.scientific_name AS scientific_name,
           coalesce(t.common_name, s.common_name,
                    f.fallback_name) AS common_name,
           b.confidence AS confidence_score, b.latitude, b.longitude, b.clip_name AS audio_clip_name,
           b.processing_time_ms, CAST(b.unlikely AS INTEGER) AS is_unlikely, b.station_id,
           CASE WHEN t.scientific_name IS NOT NULL THEN 'taxonomy'
                WHEN s.scientific_name IS NOT NULL THEN 'seed'
                WHEN l.scientific_name IS NOT NULL THEN 'fallback' ELSE 'none' END AS name_source
    FROM bronze b
    LEFT JOIN species_labels l ON b.label_id = l.id
    LEFT JOIN fallback_names f ON b.label_id = f.label_id
    LEFT JOIN tax t ON lower(l.scientific_name) = t.scientific_name
    LEFT JOIN species_common_names s ON lower(l.scientific_name) = s.scientific_name
),
staged AS (SELECT * EXCLUDE (name_source) FROM staged_named),
clean AS (
    SELECT raw_id AS detection_id, detected_at_utc, common_name, trim(lower(scientific_name), ' ') AS scientific_name,
           confidence_score, latitude, longitude, audio_clip_name, processing_time_ms, is_unlikely, station_id
    FROM staged
),
fact_utc AS (
    SELECT detection_id,
           timezone('America/Chicago', timezone('UTC', detected_at_utc)) AS detected_at,
           common_name, scientific_name, confidence_score, latitude, longitude, audio_clip_name, processing_time_ms,
           CASE WHEN confidence_score >= 0.70 THEN 'High' WHEN confidence_score >= 0.50 THEN 'Medium' ELSE 'Low' END
               AS confidence_tier,
           station_id, detected_at_utc
    FROM clean
    WHERE confidence_score >= 0.30 AND is_unlikely = 0
      AND CAST(detected_at_utc AS DATE) NOT IN (DATE '2026-08-16', DATE '2026-08-17')
),
fact AS (SELECT * EXCLUDE (detected_at_utc) FROM fact_utc),
tel_bronze AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY station_id, recorded_at
            ORDER BY temperature_c NULLS FIRST, humidity_pct NULLS FIRST, pressure_hpa NULLS FIRST) AS rn
        FROM raw_telemetry)
    WHERE rn = 1
),
tel AS (
    SELECT timezone('UTC', CAST(recorded_at AS TIMESTAMPTZ)) AS recorded_at_utc, station_id,
           temperature_c AS enclosure_temp_c, (temperature_c * 9) / 5 + 32 AS enclosure_temp_f,
           humidity_pct AS enclosure_humidity_pct, pressure_hpa
    FROM tel_bronze
),
one_per_id AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY detection_id ORDER BY common_name ASC NULLS LAST) AS rn
        FROM fact_utc)
    WHERE rn = 1
),
candidates AS (
    SELECT f.detection_id, r.recorded_at_utc, r.enclosure_temp_f, r.enclosure_humidity_pct, r.pressure_hpa,
           abs(epoch_us(r.recorded_at_utc) - epoch_us(f.detected_at_utc)) AS distance_us
    FROM one_per_id f
    JOIN tel r ON r.station_id = f.station_id
     AND r.recorded_at_utc BETWEEN f.detected_at_utc - INTERVAL 15 MINUTE AND f.detected_at_utc + INTERVAL 15 MINUTE
),
nearest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY detection_id
            ORDER BY distance_us, recorded_at_utc, enclosure_temp_f NULLS FIRST, enclosure_humidity_pct NULLS FIRST,
                     pressure_hpa NULLS FIRST) AS rn
        FROM candidates)
    WHERE rn = 1
),
sensor AS (
    SELECT f.detection_id, f.detected_at, f.common_name, f.scientific_name, f.confidence_score, f.confidence_tier,
           n.enclosure_temp_f, n.enclosure_humidity_pct, n.pressure_hpa, f.station_id
    FROM one_per_id f LEFT JOIN nearest n USING (detection_id)
)
