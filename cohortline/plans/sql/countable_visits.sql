WITH plausible AS (
    SELECT microvisits.*
    FROM microvisits
    JOIN site_manifest USING (data_partner_id)
    WHERE visit_start_date >= DATE '2018-01-01' AND visit_start_date < run_date + 730
)
SELECT person_id, min(visit_start_date) AS visit_start_date, macrovisit_start_date
FROM plausible
WHERE macrovisit_start_date IS NOT NULL
GROUP BY person_id, macrovisit_start_date
UNION ALL
SELECT DISTINCT person_id, visit_start_date, macrovisit_start_date
FROM plausible
WHERE macrovisit_start_date IS NULL
