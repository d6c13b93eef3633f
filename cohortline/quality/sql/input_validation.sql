WITH records AS (
    SELECT 'person' AS table_name, to_json(t) AS record FROM person t
    UNION ALL SELECT 'person_location', to_json(t) FROM person_location t
    UNION ALL SELECT 'site_manifest', to_json(t) FROM site_manifest t
    UNION ALL SELECT 'measurement', to_json(t) FROM measurement t
    UNION ALL SELECT 'condition_occurrence', to_json(t) FROM condition_occurrence t
    UNION ALL SELECT 'microvisits', to_json(t) FROM microvisits t
    UNION ALL SELECT 'domain_days', to_json(t) FROM domain_days t
    UNION ALL SELECT 'covid_deaths', to_json(t) FROM covid_deaths t
    UNION ALL SELECT 'covid_episodes', to_json(t) FROM covid_episodes t
    UNION ALL SELECT 'concept_set_members', to_json(t) FROM concept_set_members t
    UNION ALL SELECT 'canonical_units', to_json(t) FROM canonical_units t
    UNION ALL SELECT 'concept_sheets', to_json(t) FROM concept_sheets t
)
SELECT table_name,
       column_name,
       count(record) AS row_count,
       count(record) - count(DISTINCT record::VARCHAR) AS repeated_rows,
       count(record) FILTER (json_type(record, column_name) = 'NULL') AS null_count
FROM information_schema.columns
LEFT JOIN records USING (table_name)
WHERE table_name IN (
    'person', 'person_location', 'site_manifest', 'measurement', 'condition_occurrence',
    'microvisits', 'domain_days', 'covid_deaths', 'covid_episodes', 'concept_set_members',
    'canonical_units', 'concept_sheets')
GROUP BY table_name, column_name
