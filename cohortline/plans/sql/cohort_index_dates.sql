-- uses: positive_lab_days, diagnosis_days, persons
SELECT person_id,
       lab.date AS covid_first_pcr_or_ag_lab_positive,
       diagnosis.date AS covid_first_diagnosis_date,
       least(lab.date, diagnosis.date) AS covid_first_poslab_or_diagnosis_date,
       data_partner_id
FROM (SELECT person_id, min(date) AS date FROM positive_lab_days GROUP BY person_id) lab
FULL JOIN (SELECT person_id, min(date) AS date FROM diagnosis_days GROUP BY person_id) diagnosis
    USING (person_id)
JOIN persons USING (person_id)
JOIN site_manifest USING (data_partner_id)
