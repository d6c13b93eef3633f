-- uses: members
SELECT person_id,
       index_date,
       min(date) AS reinfection_date,
       (reinfection_date - index_date)::INTEGER AS days_since_index
FROM members
JOIN positive_lab_days USING (person_id)
WHERE date > index_date + 60
GROUP BY person_id, index_date
