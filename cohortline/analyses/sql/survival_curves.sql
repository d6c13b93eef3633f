-- uses: member_follow_up, baseline_covariates
WITH followed AS (FROM member_follow_up JOIN baseline_covariates USING (person_id)),
risk_sets AS (
    SELECT age_group,
           day,
           count(*) FILTER (follow_up_days >= day) AS at_risk,
           count(*) FILTER (follow_up_days = day AND died = 1) AS deaths
    FROM (SELECT DISTINCT age_group, follow_up_days AS day FROM followed WHERE died = 1)
    JOIN followed USING (age_group)
    GROUP BY age_group, day
)
SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY age_group ORDER BY day) AS survival
FROM risk_sets
