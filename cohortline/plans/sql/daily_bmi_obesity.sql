-- uses: lab_days_by_mode
SELECT person_id, date, bmi, bmi_source, bmi_rounded, obesity
FROM lab_days_by_mode
WHERE mode = 'default' AND bmi_rounded IS NOT NULL
