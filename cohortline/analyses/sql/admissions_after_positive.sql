-- uses: positive_lab_days
SELECT person_id,
       macrovisit_start_date AS admission_date,
       min(date) AS test_date,
       (admission_date - test_date)::INTEGER AS days_after_test
FROM microvisits
JOIN positive_lab_days USING (person_id)
WHERE macrovisit_start_date - date BETWEEN 0 AND 14
GROUP BY person_id, macrovisit_start_date
