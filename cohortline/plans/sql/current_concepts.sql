-- The concepts of each named set's latest version.
SELECT DISTINCT concept_set_name, concept_id
FROM concept_set_members
WHERE is_most_recent_version AND concept_set_name IS NOT NULL AND concept_id IS NOT NULL
