-- uses: first_covid_stays
SELECT *,
       (next_admission_date - discharge_date)::INTEGER AS days_to_readmission,
       if(days_to_readmission <= 30, 1, 0) AS readmitted_30_days
FROM (SELECT person_id,
             grade,
             discharge_date,
             (SELECT min(macrovisit_start_date) FROM microvisits v
              WHERE v.person_id = stay.person_id AND macrovisit_start_date > discharge_date)
                 AS next_admission_date
      FROM first_covid_stays stay
      WHERE admission_date <= discharge_date)
