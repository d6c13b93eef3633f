-- The severity that hospital and emergency care alone give each person with episodes.
WITH support AS (SELECT person_id, fact_date FROM domain_days WHERE ecmo = 1 OR imv = 1)
SELECT person_id,
       CASE
           WHEN EXISTS (FROM support s WHERE s.person_id = e.person_id
                        AND fact_date BETWEEN first_strong_covid_hospitalization_start_date
                                          AND first_strong_covid_hospitalization_end_date)
               THEN 'Severe_ECMO_IMV_in_Hosp_around_strong_signal_COVID_index'
           WHEN first_strong_covid_hospitalization_start_date IS NOT NULL
               THEN 'Moderate_Hosp_around_strong_signal_COVID_index'
           WHEN first_strong_covid_ed_only_start_date IS NOT NULL
               THEN 'Mild_ED_around_strong_signal_COVID_index'
           WHEN EXISTS (FROM support s WHERE s.person_id = e.person_id
                        AND fact_date BETWEEN first_weak_covid_hospitalization_start_date
                                          AND first_weak_covid_hospitalization_end_date)
               THEN 'Severe_ECMO_IMV_in_Hosp_around_weak_signal_COVID_index'
           WHEN first_weak_covid_hospitalization_start_date IS NOT NULL
               THEN 'Moderate_Hosp_around_weak_signal_COVID_index'
           WHEN first_weak_covid_ed_only_start_date IS NOT NULL
               THEN 'Mild_ED_around_weak_signal_COVID_index'
       END AS care_grade
FROM covid_episodes e
