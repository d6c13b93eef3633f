-- uses: stage_persons
SELECT stage,
       count(*) FILTER (counts) AS row_count,
       if(stage = 'concept_catalog', NULL, count(DISTINCT person_id)) AS person_count
FROM stage_persons
GROUP BY stage
