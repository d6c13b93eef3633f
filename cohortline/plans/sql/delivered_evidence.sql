-- Dated positive tests and diagnoses with the yearly batch that brought them.
-- uses: positive_tests, diagnoses
SELECT person_id,
       date,
       CASE WHEN load_date < DATE '2022-01-01' THEN 1
            WHEN load_date < DATE '2023-01-01' THEN 2
            ELSE 3
       END AS batch
FROM (FROM positive_tests UNION ALL FROM diagnoses)
WHERE date IS NOT NULL
