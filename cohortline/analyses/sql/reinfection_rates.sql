-- uses: member_follow_up, baseline_covariates
WITH at_risk AS (
    SELECT *,
           (SELECT min(date) FROM positive_lab_days tests
            WHERE tests.person_id = followed.person_id
              AND date > index_date + 60 AND date <= end_date) AS reinfection_date
    FROM member_follow_up followed
    WHERE follow_up_days > 60
)
SELECT year(index_date)::INTEGER AS index_year,
       vaccinated,
       count(*) AS members,
       count(reinfection_date) AS reinfections,
       sum(coalesce(reinfection_date, end_date) - index_date - 60)::BIGINT AS days_at_risk,
       365250 * reinfections / days_at_risk AS rate_per_1000_years
FROM at_risk
JOIN baseline_covariates USING (person_id, index_date)
GROUP BY index_year, vaccinated
