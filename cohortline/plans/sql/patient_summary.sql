-- SQL cannot take its columns from data, so the features of the standard sheets are spelled out.
-- uses: confirmed_cohort, day_facts, severity_classes
WITH pre AS (
    SELECT person_id,
           max(bmi_rounded) AS bmi_max_observed_or_calculated_before_or_day_of_covid,
           sum(had_vaccine_administered)::BIGINT
               AS number_of_covid_vaccine_doses_before_or_day_of_covid,
           max(COLUMNS('^(creatinine|height|weight)$')) AS "\1_before_or_day_of_covid_indicator",
           coalesce(max(COLUMNS(['antibody_neg', 'antibody_pos', 'diabetes', 'heart_failure',
                                 'hypertension', 'kidney_disease', 'lung_disease', 'obesity',
                                 'pcr_ag_neg', 'pcr_ag_pos', 'smoker'])), 0)
               AS "\0_before_or_day_of_covid_indicator"
    FROM members
    LEFT JOIN (FROM day_facts WHERE pre_covid = 1) USING (person_id)
    GROUP BY person_id
),
strong AS (
    SELECT person_id,
           max(COLUMNS('^(base_excess|creatinine|crp|resp_rate)$'))
               AS "\1_during_strong_covid_hospitalization_indicator",
           coalesce(max(COLUMNS('^(antiviral|covid_patient_death|ecmo|imv|steroid)$')), 0)
               AS "\1_during_strong_covid_hospitalization_indicator"
    FROM members
    LEFT JOIN (FROM day_facts WHERE during_first_strong_covid_hospitalization = 1) USING (person_id)
    GROUP BY person_id
),
weak AS (
    SELECT person_id,
           max(COLUMNS('^(base_excess|creatinine|crp|resp_rate)$'))
               AS "\1_during_weak_covid_hospitalization_indicator",
           coalesce(max(COLUMNS('^(antiviral|covid_patient_death|ecmo|imv|steroid)$')), 0)
               AS "\1_during_weak_covid_hospitalization_indicator"
    FROM members
    LEFT JOIN (FROM day_facts WHERE during_first_weak_covid_hospitalization = 1) USING (person_id)
    GROUP BY person_id
),
post AS (
    SELECT person_id,
           max(bmi_rounded) AS bmi_max_observed_or_calculated_post_covid,
           sum(had_vaccine_administered)::BIGINT AS number_of_covid_vaccine_doses_post_covid,
           coalesce(max(is_first_reinfection), 0)
               AS had_at_least_one_reinfection_post_covid_indicator,
           max(COLUMNS('^(creatinine|height|weight)$')) AS "\1_post_covid_indicator",
           coalesce(max(COLUMNS(['antibody_neg', 'antibody_pos', 'diabetes', 'heart_failure',
                                 'hypertension', 'kidney_disease', 'long_covid', 'lung_disease',
                                 'obesity', 'pcr_ag_neg', 'pcr_ag_pos'])), 0)
               AS "\0_post_covid_indicator"
    FROM members
    LEFT JOIN (FROM day_facts WHERE post_covid = 1) USING (person_id)
    GROUP BY person_id
),
outcomes AS (
    SELECT person_id,
           covid_episodes.* EXCLUDE (person_id),
           coalesce(first_strong_covid_hospitalization_end_date
                    - first_strong_covid_hospitalization_start_date, 0)::INTEGER
               AS strong_covid_hospitalization_length_of_stay,
           (SELECT coalesce(max(covid_patient_death), 0) FROM covid_deaths d
            WHERE d.person_id = severity_classes.person_id) AS covid_patient_death_indicator,
           (severity_level = 'Death')::INTEGER AS death_within_specified_window_post_covid,
           severity_type
    FROM severity_classes
    LEFT JOIN covid_episodes USING (person_id)
),
units AS (
    SELECT list_sort(list(DISTINCT COLUMNS('_unit$')), 'ASC', 'NULLS LAST') FROM day_facts
)
SELECT * EXCLUDE (lists), unnest(lists)
FROM (SELECT * REPLACE (
                 coalesce(observation_period_before_covid, 0) AS observation_period_before_covid,
                 coalesce(observation_period_post_covid, 0) AS observation_period_post_covid),
             (SELECT units FROM units) AS lists
      FROM confirmed_cohort)
JOIN pre USING (person_id)
JOIN strong USING (person_id)
JOIN weak USING (person_id)
JOIN post USING (person_id)
JOIN outcomes USING (person_id)
