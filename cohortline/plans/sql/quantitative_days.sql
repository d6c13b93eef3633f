-- uses: lab_days_by_mode
SELECT * EXCLUDE (mode, lowest, highest, bmi, bmi_source)
FROM lab_days_by_mode
WHERE mode = 'default'
