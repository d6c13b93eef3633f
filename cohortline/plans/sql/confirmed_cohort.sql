-- uses: cohort_visit_history, cohort_birth_and_age, race_ethnicity_groups, distinct_addresses
SELECT dates.* EXCLUDE (data_partner_id),
       history.* EXCLUDE (person_id),
       sex, city, state, postal_code, county, age_at_covid, date_of_birth, race, race_ethnicity,
       dates.data_partner_id, run_date AS data_extraction_date, cdm_name, cdm_version,
       shift_date_yn, ages.max_num_shift_days
FROM cohort_index_dates dates
JOIN site_manifest USING (data_partner_id)
JOIN cohort_visit_history history USING (person_id)
JOIN cohort_birth_and_age ages USING (person_id)
JOIN race_ethnicity_groups USING (person_id)
JOIN persons USING (person_id)
LEFT JOIN distinct_addresses USING (location_id)
