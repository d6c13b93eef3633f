-- uses: baseline_covariates, severity_classes, race_ethnicity_groups
WITH traits AS (
    SELECT unnest([severity_level, 'All']) AS severity_level,
           coalesce(sex, 'missing') AS sex,
           race_ethnicity,
           age_group,
           COLUMNS(['vaccinated', 'diabetes', 'hypertension', 'obesity', 'kidney_disease',
                    'lung_disease', 'heart_failure', 'smoker'])::VARCHAR
    FROM baseline_covariates
    JOIN severity_classes USING (person_id)
    JOIN race_ethnicity_groups USING (person_id)
)
SELECT severity_level, variable, category, count(*) AS members, count(*) / min(size) AS share
FROM (UNPIVOT traits ON COLUMNS(* EXCLUDE (severity_level)) INTO NAME variable VALUE category)
JOIN (SELECT severity_level, count(*) AS size FROM traits GROUP BY ALL) USING (severity_level)
GROUP BY ALL
