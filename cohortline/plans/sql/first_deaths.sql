-- Each person's earliest affirmed and plausibly dated death.
-- uses: plausible_deaths
SELECT person_id, min(date) AS death_date
FROM plausible_deaths
WHERE covid_patient_death = 1
GROUP BY person_id
