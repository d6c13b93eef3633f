-- uses: baseline_covariates, severity_classes
SELECT data_partner_id,
       count(*) AS members,
       count(*) FILTER (severity_level = 'Death') AS observed_deaths,
       sum(rate) AS expected_deaths,
       observed_deaths / nullif(expected_deaths, 0) AS mortality_ratio
FROM (SELECT *, avg((severity_level = 'Death')::INTEGER) OVER (PARTITION BY age_group, male) AS rate
      FROM baseline_covariates
      JOIN severity_classes USING (person_id))
GROUP BY data_partner_id
