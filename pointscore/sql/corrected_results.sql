-- Valid results that a message changed, compared with the version of the isolate directly before it.
WITH versions AS (
    SELECT DISTINCT NULL::BIGINT AS feed_id, 'upsert' AS op, NULL::TIMESTAMPTZ AS received_at, * FROM isolates
    UNION ALL BY NAME
    SELECT DISTINCT * REPLACE (received_at::TIMESTAMPTZ AS received_at) FROM isolate_feed WHERE op IS NOT NULL
),
numbered AS (
    SELECT row_number() OVER (PARTITION BY isolate_id ORDER BY received_at NULLS FIRST, feed_id NULLS FIRST) AS place, * FROM versions
),
cells AS (
    UNPIVOT (SELECT * EXCLUDE (date, patient, age, gender, ward, mo) FROM numbered WHERE op = 'upsert')
    ON COLUMNS(* EXCLUDE (place, isolate_id, feed_id, op, received_at)) INTO NAME drug VALUE cell
)
SELECT new.feed_id, new.drug, new.isolate_id, new.received_at, old.cell AS old_result, new.cell AS new_result
FROM cells AS new JOIN cells AS old ON old.isolate_id = new.isolate_id AND old.drug = new.drug AND old.place = new.place - 1
WHERE old.cell IN ('R', 'S', 'I') AND new.cell IN ('R', 'S', 'I') AND old.cell <> new.cell
