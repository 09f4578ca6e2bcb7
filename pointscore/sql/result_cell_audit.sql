-- Frequency of every exact cell text per drug column.
WITH base AS (SELECT row_number() OVER () AS _rid, * FROM isolates),
long AS (FROM base UNPIVOT INCLUDE NULLS (cell FOR drug IN (COLUMNS(* EXCLUDE (_rid, isolate_id, date, patient, age, gender, ward, mo)))))
SELECT drug, cell, count(*) AS n, coalesce(cell = 'R', false) AS counts_as_resistant,
       (cell IS NULL OR cell IN ('R', 'S', 'I', 'NA', '')) AS valid
FROM long GROUP BY drug, cell
