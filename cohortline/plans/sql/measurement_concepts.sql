-- Each catalog row of the measurement domain with each of its current concepts.
-- uses: concept_catalog, current_concepts
SELECT *
FROM concept_catalog
JOIN current_concepts USING (concept_set_name)
WHERE contains(domain, 'measurement')
