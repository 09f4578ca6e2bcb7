-- Right-closed sampling eras.
SELECT isolate_id, year, CASE WHEN year > 2001 AND year <= 2006 THEN 'Early (2002–06)'
                WHEN year > 2006 AND year <= 2011 THEN 'Mid (2007–11)'
                WHEN year > 2011 AND year <= 2017 THEN 'Recent (2012–17)' END AS era FROM (SELECT isolate_id, CAST(year(date) AS INTEGER) AS year FROM isolates)
