-- uses: diagnoses
SELECT DISTINCT person_id, date FROM diagnoses WHERE date IS NOT NULL
