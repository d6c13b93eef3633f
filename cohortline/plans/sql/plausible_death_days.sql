-- uses: plausible_deaths
SELECT person_id, date, max(covid_patient_death) AS covid_patient_death
FROM plausible_deaths
GROUP BY person_id, date
