-- uses: cohort_visit_offsets
SELECT person_id,
       nullif(count(*) FILTER (offset_days < 0), 0) AS number_of_visits_before_covid,
       (max(visit_start_date) FILTER (offset_days <= 0)
        - min(visit_start_date) FILTER (offset_days <= 0))::INTEGER
           AS observation_period_before_covid,
       nullif(count(*) FILTER (offset_days > 0), 0) AS number_of_visits_post_covid,
       (max(visit_start_date) FILTER (offset_days >= 0)
        - min(visit_start_date) FILTER (offset_days >= 0))::INTEGER
           AS observation_period_post_covid
FROM members
LEFT JOIN cohort_visit_offsets USING (person_id)
GROUP BY person_id
