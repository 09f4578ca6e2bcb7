-- Class-balancing row weights.
WITH base AS (SELECT row_number() OVER () AS _rid, * FROM isolates),
resistant AS (
    SELECT l._rid, count(DISTINCT c.drug_class) AS k
    FROM (UNPIVOT base ON COLUMNS(* EXCLUDE (_rid, isolate_id, date, patient, age, gender, ward, mo)) INTO NAME drug VALUE cell) AS l
    JOIN drug_catalog AS c ON l.drug = c.drug_code
    WHERE l.cell = 'R'
    GROUP BY l._rid
),
lab AS (
    SELECT b.*,
           CAST(coalesce(r.k, 0) AS INTEGER) AS n_resistant_classes,
           CAST(CASE WHEN coalesce(r.k, 0) >= 3 THEN 1 ELSE 0 END AS INTEGER) AS "MDR"
    FROM base AS b LEFT JOIN resistant AS r USING (_rid)
)
SELECT isolate_id, "MDR", count(*) OVER () / (2.0 * count(*) OVER (PARTITION BY "MDR")) AS weight FROM lab
