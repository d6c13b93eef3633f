-- uses: day_facts
SELECT person_id,
       flag,
       min(date) AS first_date,
       max(date) AS last_date,
       count(*) AS days,
       max(date) FILTER (date <= covid_first_poslab_or_diagnosis_date) AS last_date_pre,
       min(date) FILTER (date > covid_first_poslab_or_diagnosis_date) AS first_date_post
FROM (UNPIVOT day_facts
      ON diabetes, hypertension, obesity, kidney_disease, lung_disease, heart_failure, long_covid,
         smoker, ecmo, imv, antiviral, steroid, had_vaccine_administered, pcr_ag_pos, pcr_ag_neg,
         antibody_pos, antibody_neg, covid_patient_death, during_macrovisit_hospitalization
      INTO NAME flag VALUE raised)
WHERE raised = 1 AND date IS NOT NULL
GROUP BY person_id, flag
