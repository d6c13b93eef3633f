-- The person of every row of every stage table. Each stage also has one row that does not count,
-- so that it is listed even when it is empty.
-- uses: concept_catalog, members, qualitative_days, quantitative_days, day_facts
SELECT unnest(['concept_catalog', 'confirmed_cohort', 'qualitative_days', 'quantitative_days',
               'day_facts', 'patient_summary']) AS stage,
       NULL::BIGINT AS person_id,
       false AS counts
UNION ALL SELECT 'concept_catalog', NULL, true FROM concept_catalog
UNION ALL SELECT 'confirmed_cohort', person_id, true FROM members
UNION ALL SELECT 'qualitative_days', person_id, true FROM qualitative_days
UNION ALL SELECT 'quantitative_days', person_id, true FROM quantitative_days
UNION ALL SELECT 'day_facts', person_id, true FROM day_facts
UNION ALL SELECT 'patient_summary', person_id, true FROM members
