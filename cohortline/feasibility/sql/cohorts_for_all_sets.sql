-- uses: current_concepts, persons
WITH charted AS (
    SELECT concept_set_name,
           person_id,
           condition_start_date AS date,
           min(date) OVER (PARTITION BY concept_set_name, person_id) AS index_date
    FROM condition_occurrence
    JOIN current_concepts ON concept_id = condition_concept_id
    JOIN persons USING (person_id)
    JOIN site_manifest USING (data_partner_id)
    WHERE date IS NOT NULL
)
SELECT concept_set_name,
       person_id,
       index_date,
       count(DISTINCT date) AS diagnosis_days,
       min(date) FILTER (date > index_date + 60) AS first_recurrence_date
FROM charted
GROUP BY concept_set_name, person_id, index_date
