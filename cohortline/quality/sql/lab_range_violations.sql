-- uses: measurement_concepts, numeric_results, persons
WITH judged AS (
    SELECT concept_set_name,
           data_partner_id,
           CASE WHEN harmonized_value IS NULL THEN 'unconverted'
                WHEN lower_bound IS NULL OR upper_bound IS NULL THEN 'unbounded'
                WHEN harmonized_value < lower_bound THEN 'below'
                WHEN harmonized_value > upper_bound THEN 'above'
           END AS fault
    FROM numeric_results
    JOIN (SELECT DISTINCT concept_set_name, concept_id, lower_bound, upper_bound
          FROM measurement_concepts WHERE is_qual = 0 AND harmonized_flag = 1) USING (concept_id)
    LEFT JOIN persons USING (person_id)
)
SELECT concept_set_name,
       data_partner_id,
       count(*) AS result_rows,
       count(*) FILTER (fault = 'unconverted') AS unconverted,
       count(*) FILTER (fault = 'unbounded') AS unbounded,
       count(*) FILTER (fault = 'below') AS below_range,
       count(*) FILTER (fault = 'above') AS above_range,
       count(*) FILTER (fault IS NULL) AS in_range,
       count(fault) / count(*) AS zeroed_share
FROM judged
GROUP BY ALL
