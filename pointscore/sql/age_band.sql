-- Right-closed age bands.
SELECT isolate_id, age, CASE WHEN age > 0 AND age <= 18 THEN 'Paediatric (<18)'
                WHEN age > 18 AND age <= 40 THEN 'Young adult (18–40)'
                WHEN age > 40 AND age <= 60 THEN 'Middle-aged (40–60)'
                WHEN age > 60 AND age <= 75 THEN 'Older adult (60–75)'
                WHEN age > 75 AND age <= 120 THEN 'Elderly (75+)' END AS age_group FROM isolates
