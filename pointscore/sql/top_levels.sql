-- The fifteen most frequent species codes, ties to the smaller code.
SELECT CAST(row_number() OVER (ORDER BY n DESC, mo) AS INTEGER) AS rank, mo, n
FROM (SELECT mo, count(*) AS n FROM isolates WHERE mo IS NOT NULL GROUP BY mo)
ORDER BY n DESC, mo LIMIT 15
