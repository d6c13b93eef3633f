-- uses: qualitative_results
SELECT person_id,
       date,
       max(if(positive, 1, 0)) AS pcr_ag_pos,
       max(if(negative, 1, 0)) AS pcr_ag_neg,
       max(if(positive, 1, 0)) AS antibody_pos,
       max(if(negative, 1, 0)) AS antibody_neg
FROM qualitative_results
GROUP BY person_id, date
