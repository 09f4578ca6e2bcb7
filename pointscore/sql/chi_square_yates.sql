-- Yates-corrected chi-square and its upper-tail p (1 df).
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
cat AS (
    SELECT *, CASE WHEN age > 0 AND age <= 18 THEN 'Paediatric (<18)'
                WHEN age > 18 AND age <= 40 THEN 'Young adult (18–40)'
                WHEN age > 40 AND age <= 60 THEN 'Middle-aged (40–60)'
                WHEN age > 60 AND age <= 75 THEN 'Older adult (60–75)'
                WHEN age > 75 AND age <= 120 THEN 'Elderly (75+)' END AS age_group,
           CASE WHEN year > 2001 AND year <= 2006 THEN 'Early (2002–06)'
                WHEN year > 2006 AND year <= 2011 THEN 'Mid (2007–11)'
                WHEN year > 2011 AND year <= 2017 THEN 'Recent (2012–17)' END AS era,
           CASE WHEN mo IN ('B_ESCHR_COLI', 'B_KLBSL_PNMN', 'B_PSDMN_AERG', 'B_PROTS_MRBL', 'B_HLCBC_PYLR', 'B_ACINB_BUMN', 'B_ENTBC_CLOC', 'B_SERRT_MRCS') THEN 'Gram-negative'
                WHEN mo IN ('B_STPHY_AURS', 'B_STPHY_CONS', 'B_STPHY_EPDR', 'B_STPHY_HMNS', 'B_STRPT_PNMN', 'B_STRPT_PYOG', 'B_ENCCS_FCLS', 'B_ENCCS_FECM') THEN 'Gram-positive'
                ELSE 'Other/Unknown' END AS gram
    FROM (SELECT *, CAST(year(date) AS INTEGER) AS year FROM lab)
),
levels(variable_text, col, level, ord) AS (VALUES
        ('Ward', 'ward', 'ICU', 0),
        ('Ward', 'ward', 'Clinical', 1),
        ('Ward', 'ward', 'Outpatient', 2),
        ('Age group', 'age_group', 'Paediatric (<18)', 3),
        ('Age group', 'age_group', 'Young adult (18–40)', 4),
        ('Age group', 'age_group', 'Middle-aged (40–60)', 5),
        ('Age group', 'age_group', 'Older adult (60–75)', 6),
        ('Age group', 'age_group', 'Elderly (75+)', 7),
        ('Gram stain', 'gram', 'Gram-negative', 8),
        ('Gram stain', 'gram', 'Gram-positive', 9),
        ('Gram stain', 'gram', 'Other/Unknown', 10),
        ('Era', 'era', 'Early (2002–06)', 11),
        ('Era', 'era', 'Mid (2007–11)', 12),
        ('Era', 'era', 'Recent (2012–17)', 13)
),
flat AS (
    SELECT "MDR", 'ward' AS col, ward AS level FROM cat UNION ALL
    SELECT "MDR", 'age_group', age_group FROM cat UNION ALL
    SELECT "MDR", 'gram', gram FROM cat UNION ALL
    SELECT "MDR", 'era', era FROM cat
),
tot AS (SELECT count(*) AS n, sum("MDR") AS p FROM cat),
cells AS (
    SELECT l.variable_text AS "Variable", l.level AS "Category", l.ord,
           CAST(count(*) FILTER (WHERE f."MDR" = 1) AS BIGINT) AS a,
           CAST(count(*) FILTER (WHERE f."MDR" = 0) AS BIGINT) AS b
    FROM levels AS l LEFT JOIN flat AS f ON f.col = l.col AND f.level = l.level
    GROUP BY ALL
),
abcd AS (
    SELECT "Variable", "Category", ord, a, b, CAST(t.p - a AS BIGINT) AS c, CAST(t.n - t.p - b AS BIGINT) AS d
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
SELECT "Variable", "Category", chi2, p FROM tail ORDER BY ord
