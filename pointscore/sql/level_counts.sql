-- Rows per level; declared bands appear even when empty.
WITH cat AS (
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
    FROM (SELECT *, CAST(year(date) AS INTEGER) AS year FROM isolates)
),
declared(variable, level) AS (VALUES
    ('age_group', 'Paediatric (<18)'), ('age_group', 'Young adult (18–40)'), ('age_group', 'Middle-aged (40–60)'),
    ('age_group', 'Older adult (60–75)'), ('age_group', 'Elderly (75+)'),
    ('era', 'Early (2002–06)'), ('era', 'Mid (2007–11)'), ('era', 'Recent (2012–17)')
),
flat AS (
    SELECT 'age_group' AS variable, age_group AS level FROM cat UNION ALL
    SELECT 'ward', ward FROM cat UNION ALL
    SELECT 'gram', gram FROM cat UNION ALL
    SELECT 'era', era FROM cat
),
counts AS (SELECT variable, level, count(*) AS n FROM flat WHERE level IS NOT NULL GROUP BY ALL)
SELECT coalesce(c.variable, d.variable) AS variable, coalesce(c.level, d.level) AS level,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM counts AS c FULL OUTER JOIN declared AS d ON c.variable = d.variable AND c.level = d.level
