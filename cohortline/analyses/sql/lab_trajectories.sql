-- uses: daily_lab_maxima, severity_classes
SELECT indicator_prefix,
       unit,
       severity_level,
       floor((date - index_date) / 7)::INTEGER AS week,
       count(*) AS person_days,
       count(DISTINCT person_id) AS persons,
       list_sort(list(value))[ceil(0.25 * count(*))::BIGINT] AS q1_value,
       list_sort(list(value))[ceil(0.5 * count(*))::BIGINT] AS median_value,
       list_sort(list(value))[ceil(0.75 * count(*))::BIGINT] AS q3_value
FROM daily_lab_maxima
JOIN severity_classes USING (person_id)
WHERE isfinite(value) AND value <> 0
GROUP BY ALL
