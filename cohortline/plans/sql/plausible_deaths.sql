-- The death records with a plausible date.
SELECT person_id, death_date AS date, covid_patient_death
FROM covid_deaths
WHERE death_date >= DATE '2018-01-01' AND death_date < data_extraction_date + 730
