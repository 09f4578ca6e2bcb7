-- The patient's latest isolate of an earlier day within a year, from all pairs of the patient's isolates.
WITH base AS (SELECT row_number() OVER () AS _rid, * FROM isolates),
resistant AS (
    SELECT l._rid, count(DISTINCT c.drug_class) AS k
    FROM (UNPIVOT base ON COLUMNS(* EXCLUDE (_rid, isolate_id, date, patient, age, gender, ward, mo)) INTO NAME drug VALUE cell) AS l
    JOIN drug_catalog AS c ON l.drug = c.drug_code
    WHERE l.cell = 'R'
    GROUP BY l._rid
),
lab AS (
    SELECT DISTINCT b.isolate_id, b.patient, b.date, CAST(coalesce(r.k, 0) >= 3 AS INTEGER) AS "MDR"
    FROM base AS b LEFT JOIN resistant AS r USING (_rid)
),
pairs AS (
    SELECT a.isolate_id, p.isolate_id AS prior_isolate_id, CAST(a.date - p.date AS INTEGER) AS days_since, p."MDR" AS "prior_MDR",
           row_number() OVER (PARTITION BY a.isolate_id ORDER BY p.date DESC, p.isolate_id DESC) AS rk
    FROM lab AS a JOIN lab AS p ON a.patient = p.patient AND a.date - p.date BETWEEN 1 AND 365
)
SELECT l.isolate_id, p.prior_isolate_id, p.days_since, p."prior_MDR"
FROM lab AS l LEFT JOIN pairs AS p ON l.isolate_id = p.isolate_id AND p.rk = 1
