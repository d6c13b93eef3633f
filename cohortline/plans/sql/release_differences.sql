-- uses: severity_classes
WITH old_dates AS (
    SELECT person_id, lab.date AS old_positive, diagnosis.date AS old_diagnosis,
           least(lab.date, diagnosis.date) AS old_index_date
    FROM (SELECT person_id, min(date) AS date FROM positive_tests
          WHERE load_date < DATE '2023-01-01' GROUP BY person_id) lab
    FULL JOIN (SELECT person_id, min(date) AS date FROM diagnoses
               WHERE load_date < DATE '2023-01-01' GROUP BY person_id) diagnosis USING (person_id)
    WHERE old_index_date IS NOT NULL
),
old_release AS (
    SELECT old_dates.*,
           if(EXISTS (FROM plausible_deaths d
                      WHERE d.person_id = old_dates.person_id AND covid_patient_death = 1
                        AND date - old_index_date BETWEEN 1 AND 59),
              'Death_within_n_days_after_COVID_index',
              coalesce(care_grade, 'Mild_No_ED_or_Hosp_around_COVID_index')) AS old_severity_type
    FROM old_dates
    LEFT JOIN care_grades USING (person_id)
)
SELECT person_id,
       if(old_index_date IS NULL, 'added', 'changed') AS change,
       old_index_date,
       index_date AS new_index_date,
       old_severity_type,
       severity_type AS new_severity_type
FROM members
JOIN severity_classes USING (person_id, index_date)
LEFT JOIN old_release USING (person_id)
WHERE old_positive IS DISTINCT FROM first_positive
   OR old_diagnosis IS DISTINCT FROM first_diagnosis
   OR old_severity_type IS DISTINCT FROM severity_type
