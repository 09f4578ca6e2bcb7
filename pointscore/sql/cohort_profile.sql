-- Cohort size and distinct species.
SELECT count(*) AS n_isolates, count(DISTINCT mo) AS n_species FROM isolates
