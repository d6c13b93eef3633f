-- The members' dated tests, each with its prefix and the meaning of its result.
-- uses: measurement_concepts, members
WITH sets AS (SELECT * FROM measurement_concepts WHERE is_qual = 1)
SELECT person_id,
       measurement_date AS date,
       indicator_prefix,
       value_as_concept_id IN (SELECT concept_id FROM sets WHERE indicator_prefix = 'Pos_Value')
           AS positive,
       value_as_concept_id IN (SELECT concept_id FROM sets WHERE indicator_prefix = 'Neg_Value')
           AS negative
FROM measurement
JOIN members USING (person_id)
JOIN sets ON concept_id = measurement_concept_id
WHERE measurement_date IS NOT NULL
