-- uses: concept_catalog, current_concepts, cohort_index_dates
SELECT person_id,
       condition_start_date AS date,
       max(if(lower(indicator_prefix) = 'cardiac', 1, 0)) AS cardiac,
       max(if(lower(indicator_prefix) = 'covid_dx', 1, 0)) AS covid_dx,
       max(if(lower(indicator_prefix) = 'diabetes', 1, 0)) AS diabetes,
       max(if(lower(indicator_prefix) = 'fatigue', 1, 0)) AS fatigue,
       max(if(lower(indicator_prefix) = 'heart_failure', 1, 0)) AS heart_failure,
       max(if(lower(indicator_prefix) = 'hypertension', 1, 0)) AS hypertension,
       max(if(lower(indicator_prefix) = 'kidney_disease', 1, 0)) AS kidney_disease,
       max(if(lower(indicator_prefix) = 'long_covid', 1, 0)) AS long_covid,
       max(if(lower(indicator_prefix) = 'lung_disease', 1, 0)) AS lung_disease,
       max(if(lower(indicator_prefix) = 'obesity', 1, 0)) AS obesity
FROM condition_occurrence
JOIN cohort_index_dates USING (person_id)
JOIN current_concepts ON concept_id = condition_concept_id
JOIN concept_catalog USING (concept_set_name)
WHERE condition_start_date IS NOT NULL
  AND indicator_prefix IS NOT NULL
  AND contains(domain, 'condition')
GROUP BY person_id, condition_start_date
