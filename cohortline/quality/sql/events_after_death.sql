-- uses: first_deaths
WITH care(person_id, table_name, date) AS (
    SELECT person_id, 'measurement', measurement_date FROM measurement
    UNION ALL
    SELECT person_id, 'condition_occurrence', condition_start_date FROM condition_occurrence
    UNION ALL
    SELECT person_id, 'microvisits', visit_start_date FROM microvisits
    UNION ALL
    SELECT person_id, 'domain_days', fact_date FROM domain_days
)
SELECT person_id,
       table_name,
       death_date,
       count(DISTINCT date) AS event_days,
       min(date) AS first_event_date,
       max(date) AS last_event_date
FROM care
JOIN first_deaths USING (person_id)
WHERE date > death_date
GROUP BY ALL
