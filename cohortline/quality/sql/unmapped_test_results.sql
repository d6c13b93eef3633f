-- uses: members
SELECT concept_set_name,
       nullif(lower(trim(regexp_replace(value_source_value, '[ \t\r\n]+', ' ', 'g'), ' ')), '')
           AS result_text,
       count(*) AS result_rows,
       count(DISTINCT person_id) AS persons,
       count(DISTINCT person_id) FILTER (index_date IS NULL) AS non_members
FROM measurement
JOIN current_concepts ON concept_id = measurement_concept_id
LEFT JOIN members USING (person_id)
WHERE concept_set_name IN ('CovidPcrAg', 'CovidAntibody')
  AND NOT EXISTS (FROM current_concepts results
                  WHERE results.concept_id = value_as_concept_id
                    AND results.concept_set_name IN ('ResultPos', 'ResultNeg'))
GROUP BY ALL
