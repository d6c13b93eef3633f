-- The sets that the custom sheet lists as measurements.
SELECT DISTINCT concept_set_name
FROM concept_sheets
WHERE sheet = 'custom' AND contains(domain, 'measurement') AND concept_set_name IS NOT NULL
