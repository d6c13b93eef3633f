-- uses: qualitative_results
SELECT person_id,
       date,
       max(if(indicator_prefix = 'PCR_AG' AND positive, 1, 0)) AS pcr_ag_pos,
       max(if(indicator_prefix = 'PCR_AG' AND negative, 1, 0)) AS pcr_ag_neg,
       max(if(indicator_prefix = 'Antibody' AND positive, 1, 0)) AS antibody_pos,
       max(if(indicator_prefix = 'Antibody' AND negative, 1, 0)) AS antibody_neg
FROM qualitative_results
GROUP BY person_id, date
