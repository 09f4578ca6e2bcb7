-- One row per resistant catalogued drug result.
WITH base AS (SELECT row_number() OVER () AS _rid, * FROM isolates)
SELECT l.isolate_id, l.drug, c.drug_class
FROM (UNPIVOT base ON COLUMNS(* EXCLUDE (_rid, isolate_id, date, patient, age, gender, ward, mo)) INTO NAME drug VALUE cell) AS l
JOIN drug_catalog AS c ON l.drug = c.drug_code
WHERE l.cell = 'R'
