-- uses: persons
SELECT CASE WHEN measurement_date IS NULL THEN 'undated'
            WHEN persons.person_id IS NULL THEN 'unknown_person'
            WHEN measurement_concept_id IS NULL THEN 'no_concept'
            WHEN value_as_concept_id IS NULL
                 AND nullif(value_as_number, 'NaN') IS NULL
                 AND nullif(harmonized_value_as_number, 'NaN') IS NULL THEN 'no_result'
            ELSE 'accepted'
       END AS verdict,
       data_partner_id,
       count(*) AS row_count,
       count(DISTINCT measurement.person_id) AS persons
FROM measurement
LEFT JOIN persons USING (person_id)
GROUP BY ALL
