-- uses: positive_lab_days, persons
WITH tested AS (
    SELECT DISTINCT person_id, measurement_date AS date
    FROM measurement
    JOIN current_concepts ON concept_id = measurement_concept_id
    WHERE concept_set_name = 'CovidPcrAg' AND date IS NOT NULL
)
SELECT data_partner_id,
       date_trunc('week', date)::DATE AS week_start,
       count(*) AS test_days,
       count(positive.person_id) AS positive_days,
       positive_days / test_days AS positivity
FROM tested
LEFT JOIN positive_lab_days positive USING (person_id, date)
LEFT JOIN persons USING (person_id)
GROUP BY data_partner_id, week_start
