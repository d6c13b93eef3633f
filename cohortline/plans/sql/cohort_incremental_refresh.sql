-- uses: confirmed_cohort, delivered_evidence
SELECT confirmed_cohort.*,
       min(batch) AS first_batch,
       min(batch) FILTER (date = covid_first_poslab_or_diagnosis_date) AS index_batch
FROM confirmed_cohort
JOIN delivered_evidence USING (person_id)
GROUP BY ALL
