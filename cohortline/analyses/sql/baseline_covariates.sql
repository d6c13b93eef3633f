-- uses: cohort_birth_and_age
WITH charted AS (
    SELECT members.person_id,
           max(if(COLUMNS('^(diabetes|hypertension|obesity|.*_disease|heart_failure|smoker)$') = 1,
                  1, 0)),
           max(if(had_vaccine_administered = 1, 1, 0)) AS vaccinated
    FROM members
    LEFT JOIN domain_days ON domain_days.person_id = members.person_id AND fact_date <= index_date
    GROUP BY members.person_id
)
SELECT person_id,
       index_date,
       members.data_partner_id,
       if(age_at_covid < 0, NULL, age_at_covid) AS age,
       CASE WHEN age IS NULL THEN 'unknown'
            WHEN age <= 17 THEN '0-17'
            WHEN age <= 49 THEN '18-49'
            WHEN age <= 64 THEN '50-64'
            ELSE '65+'
       END AS age_group,
       if(gender_concept_name = 'MALE', 1, 0) AS male,
       charted.* EXCLUDE (person_id)
FROM members
JOIN cohort_birth_and_age USING (person_id)
JOIN persons USING (person_id)
JOIN charted USING (person_id)
