WITH judged AS (
    SELECT *,
           CASE WHEN visit_start_date IS NULL THEN 'undated'
                WHEN run_date IS NULL THEN 'no_run_date'
                WHEN visit_start_date < DATE '2018-01-01' THEN 'too_early'
                WHEN visit_start_date >= run_date + 730 THEN 'too_late'
           END AS fault
    FROM microvisits
    LEFT JOIN site_manifest USING (data_partner_id)
)
SELECT data_partner_id,
       count(*) AS visit_rows,
       count(*) FILTER (fault = 'undated') AS undated,
       count(*) FILTER (fault = 'no_run_date') AS no_run_date,
       count(*) FILTER (fault = 'too_early') AS too_early,
       count(*) FILTER (fault = 'too_late') AS too_late,
       count(*) FILTER (fault IS NULL) AS plausible,
       count(macrovisit_start_date) FILTER (macrovisit_end_date IS NULL) AS open_stay_rows,
       count(*) FILTER (macrovisit_end_date < macrovisit_start_date) AS reversed_stay_rows
FROM judged
GROUP BY data_partner_id
