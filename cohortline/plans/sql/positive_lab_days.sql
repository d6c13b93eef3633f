-- uses: positive_tests
SELECT DISTINCT person_id, date FROM positive_tests WHERE date IS NOT NULL
