-- uses: stage_persons
WITH leaving AS (
    SELECT person_id
    FROM persons
    WHERE data_partner_id = (SELECT data_partner_id FROM members GROUP BY data_partner_id
                             ORDER BY count(*) DESC, data_partner_id LIMIT 1)
)
SELECT stage,
       count(stage_persons.person_id) AS rows_before,
       count(leaving.person_id) AS rows_removed,
       rows_before - rows_removed AS rows_after
FROM stage_persons
LEFT JOIN leaving ON leaving.person_id = stage_persons.person_id
WHERE stage <> 'concept_catalog'
GROUP BY stage
