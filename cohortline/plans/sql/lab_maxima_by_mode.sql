-- The members' greatest checked value per mode, day and prefix.
-- uses: numeric_results, lab_concepts_by_mode, members
SELECT mode,
       person_id,
       date,
       indicator_prefix,
       CASE WHEN harmonized_flag = 0 THEN raw_value
            WHEN harmonized_value BETWEEN lower_bound AND upper_bound THEN harmonized_value
            ELSE 0
       END AS value,
       if(harmonized_flag = 0, raw_unit, unit_name) AS unit
FROM numeric_results
JOIN members USING (person_id)
JOIN lab_concepts_by_mode USING (concept_id)
LEFT JOIN (SELECT omop_unit_concept_id, min(omop_unit_concept_name) AS unit_name
           FROM canonical_units GROUP BY ALL) ON omop_unit_concept_id = harmonized_unit_concept_id
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mode, person_id, date, indicator_prefix
                           ORDER BY value DESC NULLS LAST, unit NULLS LAST) = 1
