-- Screening table of the fifteen most frequent species codes, each versus the rest.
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
),
top AS (
    SELECT mo, row_number() OVER (ORDER BY count(*) DESC, mo) AS ord
    FROM lab WHERE mo IS NOT NULL GROUP BY mo ORDER BY count(*) DESC, mo LIMIT 15
),
tot AS (SELECT count(*) AS n, sum("MDR") AS p FROM lab),
cells AS (
    SELECT t.mo AS "Category", t.ord,
           CAST(count(*) FILTER (WHERE l."MDR" = 1) AS BIGINT) AS a,
           CAST(count(*) FILTER (WHERE l."MDR" = 0) AS BIGINT) AS b
    FROM top AS t LEFT JOIN lab AS l ON l.mo = t.mo
    GROUP BY ALL
),
abcd AS (
    SELECT 'Species' AS "Variable", "Category", ord, a, b, CAST(t.p - a AS BIGINT) AS c, CAST(t.n - t.p - b AS BIGINT) AS d
    FROM cells, tot AS t
),
chi AS (
    SELECT *, CASE WHEN (a + b) * (c + d) * (a + c) * (b + d) = 0 THEN NULL
                   ELSE (a + b + c + d)::DOUBLE * pow(greatest(abs(a::DOUBLE * d - b::DOUBLE * c) - (a + b + c + d) / 2.0, 0), 2)
                        / ((a + b)::DOUBLE * (c + d) * (a + c) * (b + d)) END AS chi2
    FROM abcd
),
-- erfc(x) by Abramowitz and Stegun 7.1.26 (absolute error below 1.5e-7)
tail AS (
    SELECT *, CASE WHEN chi2 IS NULL THEN 1.0 ELSE
        (0.254829592 * t - 0.284496736 * t * t + 1.421413741 * t * t * t - 1.453152027 * t * t * t * t
         + 1.061405429 * t * t * t * t * t) * exp(-x * x) END AS p
    FROM (SELECT *, sqrt(chi2 / 2.0) AS x, 1.0 / (1.0 + 0.3275911 * sqrt(chi2 / 2.0)) AS t FROM chi)
)
SELECT "Variable", "Category", a + b AS n,
       round_even(CASE WHEN a + b > 0 THEN 100.0 * a / (a + b) END, 1) AS "MDR_pct",
       round_even(CASE WHEN b = 0 OR c = 0 THEN NULL WHEN a = 0 OR d = 0 THEN 0.0 ELSE (a * d)::DOUBLE / (b * c) END, 2) AS "OR",
       round_even(CASE WHEN b = 0 OR c = 0 THEN NULL WHEN a = 0 OR d = 0 THEN 0.0
                ELSE (a * d)::DOUBLE / (b * c) * exp(-1.96 * sqrt(1.0 / a + 1.0 / b + 1.0 / c + 1.0 / d)) END, 2) AS "CI_lo",
       round_even(CASE WHEN b = 0 OR c = 0 OR a = 0 OR d = 0 THEN NULL
                ELSE (a * d)::DOUBLE / (b * c) * exp(1.96 * sqrt(1.0 / a + 1.0 / b + 1.0 / c + 1.0 / d)) END, 2) AS "CI_hi",
       round_even(p, 4) AS p
FROM tail ORDER BY ord
