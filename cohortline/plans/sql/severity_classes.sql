-- uses: members, care_grades, plausible_deaths
SELECT *, split_part(severity_type, '_', 1) AS severity_level
FROM (SELECT person_id,
             index_date,
             if(EXISTS (FROM plausible_deaths d
                        WHERE d.person_id = members.person_id AND covid_patient_death = 1
                          AND date - index_date BETWEEN 1 AND 59),
                'Death_within_n_days_after_COVID_index',
                coalesce(care_grade, 'Mild_No_ED_or_Hosp_around_COVID_index')) AS severity_type
      FROM members
      LEFT JOIN care_grades USING (person_id))
