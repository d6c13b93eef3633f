-- uses: measurement_concepts
SELECT indicator_prefix,
       unit_concept_name AS unit,
       count(*) AS result_rows,
       count(DISTINCT person_id) AS persons,
       min(value_as_number) AS min_value,
       list_sort(list(value_as_number))[ceil(0.5 * count(*))::BIGINT] AS median_value,
       max(value_as_number) AS max_value
FROM measurement
JOIN (SELECT DISTINCT indicator_prefix, concept_id FROM measurement_concepts WHERE is_qual = 0)
    ON concept_id = measurement_concept_id
WHERE isfinite(value_as_number) AND indicator_prefix IS NOT NULL
GROUP BY ALL
