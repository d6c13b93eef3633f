-- uses: current_concepts
WITH versions AS (
    SELECT concept_set_name, codeset_id
    FROM concept_set_members
    WHERE concept_set_name IN (
        SELECT concept_set_name FROM concept_set_members WHERE is_most_recent_version)
    GROUP BY ALL
    HAVING count(*) FILTER (is_most_recent_version) = 0
),
coded(person_id, concept_id) AS (
    SELECT person_id, measurement_concept_id FROM measurement
    UNION SELECT person_id, condition_concept_id FROM condition_occurrence
),
old_concepts AS (
    SELECT versions.*, concept_id
    FROM versions JOIN concept_set_members USING (concept_set_name, codeset_id)
    WHERE concept_id IS NOT NULL
),
new_concepts AS (FROM versions JOIN current_concepts USING (concept_set_name)),
old_persons AS (SELECT * EXCLUDE (concept_id) FROM old_concepts JOIN coded USING (concept_id)),
new_persons AS (SELECT * EXCLUDE (concept_id) FROM new_concepts JOIN coded USING (concept_id)),
changes AS (
    SELECT 'added' AS change, * FROM (FROM new_concepts EXCEPT FROM old_concepts)
    UNION ALL SELECT 'removed', * FROM (FROM old_concepts EXCEPT FROM new_concepts)
    UNION ALL SELECT 'gained', * FROM (FROM new_persons EXCEPT FROM old_persons)
    UNION ALL SELECT 'lost', * FROM (FROM old_persons EXCEPT FROM new_persons)
)
SELECT versions.*,
       count(*) FILTER (change = 'added') AS concepts_added,
       count(*) FILTER (change = 'removed') AS concepts_removed,
       count(*) FILTER (change = 'gained') AS persons_gained,
       count(*) FILTER (change = 'lost') AS persons_lost
FROM versions
LEFT JOIN changes USING (concept_set_name, codeset_id)
GROUP BY ALL
