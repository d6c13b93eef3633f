-- Measurements with a raw or a harmonized number, NaN read as null.
SELECT person_id,
       measurement_date AS date,
       measurement_concept_id AS concept_id,
       nullif(value_as_number, 'NaN') AS raw_value,
       unit_concept_name AS raw_unit,
       nullif(harmonized_value_as_number, 'NaN') AS harmonized_value,
       harmonized_unit_concept_id
FROM measurement
WHERE raw_value IS NOT NULL OR harmonized_value IS NOT NULL
