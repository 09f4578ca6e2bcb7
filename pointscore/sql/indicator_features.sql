-- The eight 0/1 scorecard indicators.
WITH ind AS (
    SELECT *,
           CASE WHEN age >= 60 THEN 1 ELSE 0 END AS age_60plus,
           CASE WHEN age >= 75 THEN 1 ELSE 0 END AS age_75plus,
           CASE WHEN ward = 'ICU' THEN 1 ELSE 0 END AS "ward_ICU",
           CASE WHEN ward = 'Clinical' THEN 1 ELSE 0 END AS "ward_Clinical",
           CASE WHEN mo IN ('B_ESCHR_COLI', 'B_KLBSL_PNMN', 'B_PSDMN_AERG', 'B_PROTS_MRBL', 'B_HLCBC_PYLR', 'B_ACINB_BUMN', 'B_ENTBC_CLOC', 'B_SERRT_MRCS') THEN 1 ELSE 0 END AS gram_neg,
           CASE WHEN gender = 'M' THEN 1 ELSE 0 END AS male,
           CASE WHEN year(date) >= 2012 THEN 1 ELSE 0 END AS era_recent,
           CASE WHEN year(date) >= 2007 AND year(date) < 2012 THEN 1 ELSE 0 END AS era_mid
    FROM isolates
)
SELECT isolate_id, "age_60plus", "age_75plus", "ward_ICU", "ward_Clinical", "gram_neg", "male", "era_recent", "era_mid" FROM ind
