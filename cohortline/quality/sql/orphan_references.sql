WITH links(table_name, column_name) AS (
    VALUES ('measurement', 'person_id'),
           ('condition_occurrence', 'person_id'),
           ('microvisits', 'person_id'),
           ('domain_days', 'person_id'),
           ('covid_deaths', 'person_id'),
           ('covid_episodes', 'person_id'),
           ('person', 'location_id'),
           ('person', 'data_partner_id'),
           ('microvisits', 'data_partner_id')
),
pointers(table_name, column_name, id) AS (
    SELECT 'measurement', 'person_id', person_id FROM measurement
    UNION ALL SELECT 'condition_occurrence', 'person_id', person_id FROM condition_occurrence
    UNION ALL SELECT 'microvisits', 'person_id', person_id FROM microvisits
    UNION ALL SELECT 'domain_days', 'person_id', person_id FROM domain_days
    UNION ALL SELECT 'covid_deaths', 'person_id', person_id FROM covid_deaths
    UNION ALL SELECT 'covid_episodes', 'person_id', person_id FROM covid_episodes
    UNION ALL SELECT 'person', 'location_id', location_id FROM person
    UNION ALL SELECT 'person', 'data_partner_id', data_partner_id FROM person
    UNION ALL SELECT 'microvisits', 'data_partner_id', data_partner_id FROM microvisits
),
targets(column_name, id) AS (
    SELECT 'person_id', person_id FROM person
    UNION SELECT 'location_id', location_id FROM person_location
    UNION SELECT 'data_partner_id', data_partner_id FROM site_manifest
)
SELECT table_name,
       column_name,
       count(pointers.table_name) AS row_count,
       count(pointers.table_name) - count(pointers.id) AS null_rows,
       count(pointers.id) FILTER (targets.id IS NULL) AS orphan_rows,
       count(DISTINCT pointers.id) FILTER (targets.id IS NULL) AS orphan_ids
FROM links
LEFT JOIN pointers USING (table_name, column_name)
LEFT JOIN targets USING (column_name, id)
GROUP BY ALL
