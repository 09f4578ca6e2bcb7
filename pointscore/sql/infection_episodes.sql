-- Current isolates of one patient and species, each less than 30 days after the one before.
WITH versions AS (
    SELECT NULL::BIGINT AS feed_id, 'upsert' AS op, NULL::TIMESTAMPTZ AS received_at, * FROM isolates
    UNION ALL BY NAME
    SELECT * REPLACE (received_at::TIMESTAMPTZ AS received_at) FROM isolate_feed WHERE op IS NOT NULL
),
base AS (
    SELECT row_number() OVER () AS _rid, * EXCLUDE (rk, op, feed_id, received_at)
    FROM (SELECT *, row_number() OVER (PARTITION BY isolate_id ORDER BY received_at DESC NULLS LAST, feed_id DESC NULLS LAST) AS rk FROM versions)
    WHERE rk = 1 AND op <> 'delete'
),
resistant AS (
    SELECT l._rid, count(DISTINCT c.drug_class) AS k, string_agg(DISTINCT c.drug_class, '+' ORDER BY c.drug_class) AS pattern
    FROM (UNPIVOT base ON COLUMNS(* EXCLUDE (_rid, isolate_id, date, patient, age, gender, ward, mo)) INTO NAME drug VALUE cell) AS l
    JOIN drug_catalog AS c ON l.drug = c.drug_code
    WHERE l.cell = 'R'
    GROUP BY l._rid
),
lab AS (
    SELECT b.isolate_id, b.date, b.patient, b.ward, b.mo, r.pattern, CAST(coalesce(r.k, 0) >= 3 AS INTEGER) AS "MDR"
    FROM base AS b LEFT JOIN resistant AS r USING (_rid)
    WHERE b.date <> DATE '1900-01-01'
),
gaps AS (
    SELECT *, coalesce(date - lag(date) OVER w >= 30, true) AS starts
    FROM lab WHERE patient IS NOT NULL AND mo IS NOT NULL
    WINDOW w AS (PARTITION BY patient, mo ORDER BY date, isolate_id)
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY patient, mo ORDER BY date, isolate_id ROWS UNBOUNDED PRECEDING) AS episode FROM gaps
)
SELECT patient, mo, min(date) AS first_date, max(date) AS last_date, count(*) AS n_isolates, max("MDR") AS "MDR"
FROM numbered GROUP BY patient, mo, episode
