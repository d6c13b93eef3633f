-- uses: first_covid_stays, severity_classes
WITH stays AS (FROM first_covid_stays WHERE grade = 'strong' AND admission_date <= discharge_date),
starts AS (
    SELECT person_id, treatment, min(fact_date) AS started
    FROM (UNPIVOT domain_days ON antiviral, ecmo, imv, steroid INTO NAME treatment VALUE given)
    JOIN stays USING (person_id)
    WHERE given = 1 AND fact_date BETWEEN admission_date AND discharge_date
    GROUP BY ALL
),
paths AS (
    SELECT person_id, string_agg(step, '>' ORDER BY started) AS steps
    FROM (SELECT person_id, started, string_agg(treatment, '+' ORDER BY treatment) AS step
          FROM starts GROUP BY ALL)
    GROUP BY person_id
)
SELECT coalesce(steps, 'none') AS path,
       count(*) AS members,
       count(*) FILTER (severity_level = 'Death') AS deaths
FROM stays
JOIN severity_classes USING (person_id)
LEFT JOIN paths USING (person_id)
GROUP BY ALL
