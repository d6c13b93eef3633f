-- uses: first_covid_stays
SELECT grade,
       date_trunc('quarter', admission_date)::DATE AS start_quarter,
       count(*) AS stays,
       count(*) - count(days) AS unusable_stays,
       avg(days) AS mean_days,
       list_sort(list(days), 'ASC', 'NULLS LAST')[ceil(0.5 * count(days))::BIGINT] AS median_days,
       list_sort(list(days), 'ASC', 'NULLS LAST')[ceil(0.9 * count(days))::BIGINT] AS p90_days,
       max(days) AS max_days
FROM (SELECT *,
             if(admission_date <= discharge_date, discharge_date - admission_date, NULL)::INTEGER
                 AS days
      FROM first_covid_stays
      WHERE admission_date IS NOT NULL)
GROUP BY ALL
