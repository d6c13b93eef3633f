-- uses: severity_classes
WITH onsets AS (
    SELECT person_id, condition, min(fact_date) AS onset
    FROM (UNPIVOT domain_days ON COLUMNS(* EXCLUDE (person_id, fact_date, source_table))
          INTO NAME condition VALUE charted)
    WHERE charted = 1
    GROUP BY ALL
),
followed AS (
    SELECT *, unnest(['diabetes', 'hypertension', 'obesity', 'kidney_disease', 'lung_disease',
                      'heart_failure', 'long_covid']) AS condition
    FROM severity_classes
)
SELECT condition,
       severity_level,
       count(*) AS at_risk,
       count(onset) AS new_cases,
       new_cases / at_risk AS share,
       list_sort(list(onset - index_date), 'ASC', 'NULLS LAST')[ceil(0.5 * new_cases)::BIGINT]
           ::INTEGER AS median_days
FROM followed
LEFT JOIN onsets USING (person_id, condition)
WHERE onset IS NULL OR onset > index_date
GROUP BY condition, severity_level
