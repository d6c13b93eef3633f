-- Charted COVID-19 diagnoses, dated or not.
-- uses: current_concepts
SELECT person_id, condition_start_date AS date, load_date
FROM condition_occurrence
WHERE condition_concept_id IN (
        SELECT concept_id FROM current_concepts WHERE concept_set_name = 'CovidDiagnosis')
