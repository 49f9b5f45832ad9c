-- include: previous_state
, before AS (SELECT scientific_name, min(detected_at) AS t, max_by(confidence_score >= 0.70, (-epoch_us(detected_at), confidence_score)) AS c
             FROM p_fact WHERE scientific_name IS NOT NULL GROUP BY 1),
after AS (SELECT scientific_name, min(detected_at) AS t, max_by(confidence_score >= 0.70, (-epoch_us(detected_at), confidence_score)) AS c
          FROM fact WHERE scientific_name IS NOT NULL GROUP BY 1),
changes AS (
    SELECT scientific_name, CASE WHEN b.t IS NULL THEN 'new' WHEN a.t IS NULL THEN 'gone' WHEN a.t < b.t THEN 'earlier'
                                 WHEN a.t > b.t THEN 'later' WHEN a.c <> b.c THEN 'rescored' END AS change,
           b.t AS first_before, a.t AS first_after, b.c AS claimed_before, a.c AS claimed_after
    FROM before b FULL JOIN after a USING (scientific_name))
SELECT * FROM changes WHERE change IS NOT NULL
