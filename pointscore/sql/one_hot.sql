-- One 0/1 column per observed ward level of these tables.
SELECT isolate_id,
       CASE WHEN ward = 'Clinical' THEN 1 ELSE 0 END AS "ward_Clinical",
       CASE WHEN ward = 'ICU' THEN 1 ELSE 0 END AS "ward_ICU",
       CASE WHEN ward = 'Outpatient' THEN 1 ELSE 0 END AS "ward_Outpatient"
FROM isolates
