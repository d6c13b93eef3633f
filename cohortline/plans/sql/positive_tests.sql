-- PCR and antigen tests with a positive result, dated or not.
-- uses: current_concepts
SELECT person_id, measurement_date AS date, load_date
FROM measurement
WHERE measurement_concept_id IN (
        SELECT concept_id FROM current_concepts WHERE concept_set_name = 'CovidPcrAg')
  AND value_as_concept_id IN (
        SELECT concept_id FROM current_concepts WHERE concept_set_name = 'ResultPos')
