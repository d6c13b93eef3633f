-- uses: members, plausible_deaths
WITH variants AS (
    SELECT definition, unnest([30, 45, 60, 90, 180]) AS window_days
    FROM (SELECT unnest(['earliest', 'lab_only', 'diagnosis_only']) AS definition)
),
anchored AS (
    SELECT person_id,
           unnest(['earliest', 'lab_only', 'diagnosis_only']) AS definition,
           unnest([index_date, first_positive, first_diagnosis]) AS anchor
    FROM members
),
judged AS (
    SELECT *,
           EXISTS (FROM positive_lab_days t
                   WHERE t.person_id = anchored.person_id AND date > anchor + window_days)
               AS has_reinfection,
           EXISTS (FROM plausible_deaths d
                   WHERE d.person_id = anchored.person_id AND covid_patient_death = 1
                     AND date > anchor AND date < anchor + window_days) AS has_died
    FROM variants
    LEFT JOIN anchored USING (definition)
)
SELECT definition,
       window_days,
       count(anchor) AS members,
       count(*) FILTER (has_reinfection) AS reinfected,
       count(*) FILTER (has_died) AS window_deaths
FROM judged
GROUP BY ALL
