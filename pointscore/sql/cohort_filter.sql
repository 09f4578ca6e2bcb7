-- Age and score of the High tier under the saved card.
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
),
card AS (SELECT * FROM scorecards ORDER BY card_id LIMIT 1),
pts AS (
    SELECT coalesce(max(CASE WHEN f.feature = 'age_60plus' THEN f.points END), 0) AS "p_age_60plus",
           coalesce(max(CASE WHEN f.feature = 'age_75plus' THEN f.points END), 0) AS "p_age_75plus",
           coalesce(max(CASE WHEN f.feature = 'ward_ICU' THEN f.points END), 0) AS "p_ward_ICU",
           coalesce(max(CASE WHEN f.feature = 'ward_Clinical' THEN f.points END), 0) AS "p_ward_Clinical",
           coalesce(max(CASE WHEN f.feature = 'gram_neg' THEN f.points END), 0) AS "p_gram_neg",
           coalesce(max(CASE WHEN f.feature = 'male' THEN f.points END), 0) AS "p_male",
           coalesce(max(CASE WHEN f.feature = 'era_recent' THEN f.points END), 0) AS "p_era_recent",
           coalesce(max(CASE WHEN f.feature = 'era_mid' THEN f.points END), 0) AS "p_era_mid"
    FROM (SELECT unnest(factors) AS f FROM card)
),
tiers AS (
    SELECT t.tier, t.lo, t.hi, ord
    FROM (SELECT unnest(tiers) AS t, unnest(range(1, len(tiers) + 1)) AS ord FROM card)
),
scored AS (
    SELECT s.*, CAST(s.raw_score - (SELECT score_offset FROM card) AS INTEGER) AS risk_score
    FROM (SELECT i.*, CAST(i."age_60plus" * p."p_age_60plus" + i."age_75plus" * p."p_age_75plus" + i."ward_ICU" * p."p_ward_ICU" + i."ward_Clinical" * p."p_ward_Clinical" + i."gram_neg" * p."p_gram_neg" + i."male" * p."p_male" + i."era_recent" * p."p_era_recent" + i."era_mid" * p."p_era_mid" AS INTEGER) AS raw_score
          FROM ind AS i, pts AS p) AS s
),
tiered AS (
    SELECT s.*, coalesce(
        (SELECT t.tier FROM tiers AS t WHERE s.risk_score >= t.lo AND s.risk_score < t.hi ORDER BY t.ord LIMIT 1),
        CASE WHEN s.risk_score < (SELECT lo FROM tiers WHERE ord = 1) THEN (SELECT tier FROM tiers WHERE ord = 1)
             ELSE (SELECT tier FROM tiers ORDER BY ord DESC LIMIT 1) END) AS risk_tier
    FROM scored AS s
)
SELECT isolate_id, age, risk_score FROM tiered WHERE risk_tier = 'High'
