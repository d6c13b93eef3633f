-- uses: merged_person_days, cohort_index_dates
WITH anchored AS (
    SELECT *, date - covid_first_poslab_or_diagnosis_date AS days_since
    FROM cohort_index_dates
    LEFT JOIN merged_person_days USING (person_id)
    FULL JOIN covid_episodes USING (person_id)
),
reinfections AS (
    SELECT person_id, min(date) AS reinfection_date
    FROM anchored
    WHERE pcr_ag_pos = 1 AND days_since > 60
    GROUP BY person_id
)
SELECT person_id, date, covid_first_pcr_or_ag_lab_positive, covid_first_diagnosis_date,
       covid_first_poslab_or_diagnosis_date,
       coalesce(COLUMNS(['diabetes', 'hypertension', 'obesity', 'kidney_disease', 'lung_disease',
                         'heart_failure', 'long_covid', 'smoker', 'ecmo', 'imv', 'antiviral',
                         'steroid', 'had_vaccine_administered', 'pcr_ag_pos', 'pcr_ag_neg',
                         'antibody_pos', 'antibody_neg']), 0),
       height, height_unit, weight, weight_unit, creatinine, creatinine_unit, crp, crp_unit,
       base_excess, base_excess_unit, resp_rate, resp_rate_unit, bmi_unit, bmi_rounded,
       coalesce(covid_patient_death, 0) AS covid_patient_death,
       if(date = reinfection_date, 1, 0) AS is_first_reinfection,
       if(covid_patient_death = 1 AND days_since BETWEEN 1 AND 59, 1, 0)
           AS death_within_specified_window_post_covid,
       if(days_since <= 0, 1, 0) AS pre_covid,
       if(days_since > 0, 1, 0) AS post_covid,
       if(date BETWEEN first_strong_covid_hospitalization_start_date
                   AND first_strong_covid_hospitalization_end_date, 1, 0)
           AS during_first_strong_covid_hospitalization,
       if(date = first_strong_covid_ed_only_start_date, 1, 0) AS during_first_strong_covid_ed_visit,
       if(date BETWEEN first_weak_covid_hospitalization_start_date
                   AND first_weak_covid_hospitalization_end_date, 1, 0)
           AS during_first_weak_covid_hospitalization,
       if(date = first_weak_covid_ed_only_start_date, 1, 0) AS during_first_weak_covid_ed_visit,
       EXISTS (FROM microvisits v
               WHERE v.person_id = anchored.person_id
                 AND date BETWEEN macrovisit_start_date AND macrovisit_end_date)::INTEGER
           AS during_macrovisit_hospitalization
FROM anchored
LEFT JOIN reinfections USING (person_id)
