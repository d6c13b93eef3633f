-- uses: daily_bmi_obesity
SELECT person_id,
       index_date,
       date AS bmi_date,
       (date - index_date)::INTEGER AS offset_days,
       bmi_rounded,
       obesity
FROM members
LEFT JOIN daily_bmi_obesity USING (person_id)
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY abs(offset_days), date) = 1
