-- uses: current_concepts
WITH coded(table_name, concept_id) AS (
    SELECT 'measurement', measurement_concept_id FROM measurement
    UNION ALL
    SELECT 'condition_occurrence', condition_concept_id FROM condition_occurrence
)
SELECT table_name, concept_id, count(*) AS estimated_rows
FROM coded
ANTI JOIN (FROM current_concepts SEMI JOIN concept_sheets USING (concept_set_name))
    USING (concept_id)
WHERE concept_id IS NOT NULL
GROUP BY table_name, concept_id
QUALIFY count(*) >= 0.005 * sum(count(*)) OVER (PARTITION BY table_name)
