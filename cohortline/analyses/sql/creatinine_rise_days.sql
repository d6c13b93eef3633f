-- uses: daily_lab_maxima
WITH results AS (
    FROM daily_lab_maxima WHERE indicator_prefix = 'CREATININE' AND isfinite(value) AND value > 0
)
SELECT today.person_id,
       today.date,
       today.value,
       earlier.value AS baseline_value,
       earlier.date AS baseline_date,
       (today.date - index_date)::INTEGER AS offset_days
FROM results today
JOIN members USING (person_id)
JOIN results earlier
    ON earlier.person_id = today.person_id AND today.date - earlier.date BETWEEN 1 AND 7
QUALIFY row_number() OVER (PARTITION BY today.person_id, today.date
                           ORDER BY earlier.value, earlier.date DESC) = 1
    AND today.value >= 1.5::DOUBLE * earlier.value
