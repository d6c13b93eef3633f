-- uses: members
SELECT data_partner_id,
       date_trunc('quarter', index_date)::DATE AS index_quarter,
       count(*) AS members,
       count(*) FILTER (first_diagnosis IS NULL) AS lab_only,
       count(*) FILTER (first_positive IS NULL) AS diagnosis_only,
       count(*) FILTER (first_positive = first_diagnosis) AS same_day,
       count(*) FILTER (first_positive < first_diagnosis) AS lab_first,
       count(*) FILTER (first_positive > first_diagnosis) AS diagnosis_first,
       avg(abs(first_positive - first_diagnosis)) AS mean_gap_days
FROM members
GROUP BY ALL
