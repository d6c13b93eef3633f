-- The concepts of the quantitative sets: by default, with pinned versions, and with
-- harmonization limited to sets of a single concept.
-- uses: measurement_concepts
WITH single_member_sets AS (
    SELECT min(concept_set_name) AS concept_set_name
    FROM concept_set_members
    JOIN canonical_units USING (codeset_id)
    GROUP BY codeset_id
    HAVING count(*) = 1
),
by_mode AS (
    SELECT 'default' AS mode, * FROM measurement_concepts
    UNION ALL BY NAME
    SELECT 'single_member' AS mode,
           * REPLACE (if(concept_set_name IN (FROM custom_measures EXCEPT FROM single_member_sets),
                         0, 1) AS harmonized_flag)
    FROM measurement_concepts
    UNION ALL BY NAME
    SELECT 'pinned' AS mode, c.*, m.concept_id
    FROM concept_catalog c
    JOIN concept_sheets s
        ON s.concept_set_name IS NOT DISTINCT FROM c.concept_set_name
       AND s.pre_during_post IS NOT DISTINCT FROM c.pre_during_post
       AND s.indicator_prefix = c.indicator_prefix
       AND s.domain = c.domain
    JOIN concept_set_members m
        ON if(s.codeset_id IS NULL,
              m.concept_set_name = s.concept_set_name AND m.is_most_recent_version,
              m.codeset_id = s.codeset_id)
)
SELECT *
FROM by_mode
WHERE is_qual = 0 AND contains(domain, 'measurement') AND indicator_prefix IS NOT NULL
