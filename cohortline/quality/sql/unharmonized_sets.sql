-- uses: canonical_ranges, current_concepts
WITH lacking AS (
    SELECT DISTINCT sheet, concept_set_name, indicator_prefix
    FROM concept_sheets
    ANTI JOIN canonical_ranges USING (concept_set_name)
    WHERE contains(domain, 'measurement')
      AND (concept_set_name IN ('CovidPcrAg', 'CovidAntibody', 'ResultPos', 'ResultNeg'))
          IS NOT TRUE
)
SELECT lacking.*,
       count(measurement_id) AS measurement_rows,
       count(DISTINCT person_id) AS persons,
       count(DISTINCT unit_concept_name) AS raw_units
FROM lacking
LEFT JOIN current_concepts USING (concept_set_name)
LEFT JOIN measurement ON measurement_concept_id = concept_id
GROUP BY ALL
