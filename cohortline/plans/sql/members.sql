-- The cohort's members under short column names.
-- uses: cohort_index_dates
SELECT person_id,
       covid_first_pcr_or_ag_lab_positive AS first_positive,
       covid_first_diagnosis_date AS first_diagnosis,
       covid_first_poslab_or_diagnosis_date AS index_date,
       data_partner_id
FROM cohort_index_dates
