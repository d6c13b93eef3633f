-- uses: canonical_ranges, custom_measures
SELECT sheet.*,
       (SELECT max(codeset_id) FROM concept_set_members m
        WHERE m.concept_set_name = sheet.concept_set_name AND is_most_recent_version) AS codeset_id,
       if(sheet.concept_set_name IN (FROM custom_measures) AND ranges.concept_set_name IS NULL,
          0, 1) AS harmonized_flag,
       lower_bound,
       upper_bound,
       if(sheet.concept_set_name IN ('CovidPcrAg', 'CovidAntibody', 'ResultPos', 'ResultNeg'),
          1, 0) AS is_qual
FROM (SELECT DISTINCT concept_set_name, indicator_prefix, domain, pre_during_post
      FROM concept_sheets) sheet
LEFT JOIN canonical_ranges ranges ON ranges.concept_set_name = sheet.concept_set_name
