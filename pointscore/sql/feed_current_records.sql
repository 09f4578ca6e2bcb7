-- Current version of every isolate the feed mentions.
WITH m AS (SELECT DISTINCT * FROM isolate_feed WHERE op IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY isolate_id ORDER BY received_at DESC, feed_id DESC) AS rk FROM m)
SELECT isolate_id, feed_id, received_at, date, patient, age, gender, ward, mo
FROM ranked WHERE rk = 1 AND op <> 'delete'
