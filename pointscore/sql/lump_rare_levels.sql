-- Top fifteen species kept, everything else lumped.
WITH top AS (SELECT mo FROM isolates WHERE mo IS NOT NULL GROUP BY mo ORDER BY count(*) DESC, mo LIMIT 15)
SELECT i.isolate_id, i.mo, CASE WHEN i.mo IN (SELECT mo FROM top) THEN i.mo ELSE 'Other' END AS sp_grp
FROM isolates AS i
