-- uses: baseline_covariates, severity_classes
WITH strata AS (
    SELECT year(index_date)::INTEGER AS index_year,
           count(*) FILTER (vaccinated = 1 AND severity_level <> 'Mild') AS a,
           count(*) FILTER (vaccinated = 1 AND severity_level = 'Mild') AS b,
           count(*) FILTER (vaccinated = 0 AND severity_level <> 'Mild') AS c,
           count(*) FILTER (vaccinated = 0 AND severity_level = 'Mild') AS d,
           count(*) AS n
    FROM baseline_covariates
    JOIN severity_classes USING (person_id, index_date)
    GROUP BY index_year, data_partner_id, age_group
)
SELECT index_year,
       sum(a)::BIGINT AS vaccinated_cases,
       sum(b)::BIGINT AS vaccinated_others,
       sum(c)::BIGINT AS unvaccinated_cases,
       sum(d)::BIGINT AS unvaccinated_others,
       sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
       sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_odds_ratio
FROM strata
GROUP BY index_year
