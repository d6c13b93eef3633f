-- The members' first COVID-19 stays, one row per grade.
-- uses: members
SELECT person_id,
       unnest(['strong', 'weak']) AS grade,
       unnest([first_strong_covid_hospitalization_start_date,
               first_weak_covid_hospitalization_start_date]) AS admission_date,
       unnest([first_strong_covid_hospitalization_end_date,
               first_weak_covid_hospitalization_end_date]) AS discharge_date
FROM covid_episodes
SEMI JOIN members USING (person_id)
