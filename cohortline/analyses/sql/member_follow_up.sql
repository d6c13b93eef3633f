-- uses: members, first_deaths
SELECT person_id,
       index_date,
       if(death_date <= run_date, death_date, run_date) AS end_date,
       (end_date - index_date)::INTEGER AS follow_up_days,
       if(death_date <= run_date, 1, 0) AS died
FROM members
JOIN site_manifest USING (data_partner_id)
LEFT JOIN first_deaths USING (person_id)
WHERE index_date BETWEEN DATE '2018-01-01' AND run_date
  AND (death_date IS NULL OR death_date >= index_date)
