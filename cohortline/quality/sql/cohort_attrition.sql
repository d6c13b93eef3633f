-- uses: members
WITH evidence AS (FROM positive_tests UNION ALL FROM diagnoses),
steps(step, label, persons) AS (
    SELECT 1, 'any_record', count(*)
    FROM (SELECT person_id FROM person
          UNION SELECT person_id FROM measurement
          UNION SELECT person_id FROM condition_occurrence)
    UNION ALL
    SELECT 2, 'evidence', count(DISTINCT person_id) FROM evidence
    UNION ALL
    SELECT 3, 'dated_evidence', count(DISTINCT person_id) FROM evidence WHERE date IS NOT NULL
    UNION ALL
    SELECT 4, 'known_person', count(DISTINCT person_id)
    FROM evidence JOIN person USING (person_id) WHERE date IS NOT NULL
    UNION ALL
    SELECT 5, 'known_site', count(*) FROM members
)
SELECT *, coalesce(lag(persons) OVER (ORDER BY step) - persons, 0) AS lost FROM steps
