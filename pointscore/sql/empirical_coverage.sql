-- Share of first isolates that a drug or a pair covers in a ward, each species weighted by its first isolates there.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY patient, mo, year(date) ORDER BY date, isolate_id) AS place
    FROM isolates WHERE patient IS NOT NULL AND mo IS NOT NULL AND date <> DATE '1900-01-01'
),
firsts AS (SELECT row_number() OVER () AS _rid, * EXCLUDE (place) FROM ranked WHERE place = 1 AND ward IS NOT NULL),
cells AS (
    SELECT _rid, ward, mo, drug, cell = 'S' AS works
    FROM (UNPIVOT firsts ON COLUMNS(* EXCLUDE (_rid, isolate_id, date, patient, age, gender, ward, mo)) INTO NAME drug VALUE cell)
    WHERE cell IN ('R', 'S', 'I')
),
counts AS (
    SELECT a.ward, a.mo, CASE WHEN a.drug = b.drug THEN a.drug ELSE a.drug || '+' || b.drug END AS regimen,
           count(*) AS tested, count(*) FILTER (WHERE a.works OR b.works) AS covered
    FROM cells AS a JOIN cells AS b ON a._rid = b._rid AND a.drug <= b.drug
    GROUP BY ALL HAVING count(*) >= 30
),
species AS (SELECT ward, mo, count(*) AS n FROM firsts GROUP BY ward, mo),
wards AS (SELECT ward, count(*) AS n FROM firsts GROUP BY ward)
SELECT ward, regimen, 100.0 * sum(s.n * covered / tested) / sum(s.n) AS pct_covered, 100.0 * sum(s.n) / any_value(w.n) AS pct_known
FROM counts JOIN species AS s USING (ward, mo) JOIN wards AS w USING (ward)
GROUP BY ward, regimen
