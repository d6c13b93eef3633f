-- uses: persons
WITH records(table_name, id, person_id, date, load_date) AS (
    SELECT 'measurement', measurement_id, person_id, measurement_date, load_date
    FROM measurement
    UNION ALL
    SELECT 'condition_occurrence', condition_occurrence_id, person_id, condition_start_date,
           load_date
    FROM condition_occurrence
    UNION ALL
    SELECT 'microvisits', visit_occurrence_id, person_id, visit_start_date, load_date
    FROM microvisits
),
lags AS (
    SELECT table_name, person_id, (load_date - date)::INTEGER AS days
    FROM records
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY load_date) = 1
)
SELECT table_name,
       data_partner_id,
       count(*) AS records,
       count(*) FILTER (days < 0) AS future_records,
       count(*) FILTER (days > 30) AS late_records,
       list_sort(list(days))[ceil(0.5 * count(*))::BIGINT] AS median_lag,
       list_sort(list(days))[ceil(0.99 * count(*))::BIGINT] AS p99_lag
FROM lags
LEFT JOIN persons USING (person_id)
GROUP BY ALL
