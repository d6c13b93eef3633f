-- One row per person.
SELECT DISTINCT * FROM person
