-- uses: members
WITH RECURSIVE starts(person_id, episode_number, start_date) AS (
    SELECT person_id, 1, index_date FROM members
    UNION ALL
    SELECT person_id, episode_number + 1, min(date)
    FROM starts
    JOIN positive_lab_days USING (person_id)
    WHERE date > start_date + 60
    GROUP BY person_id, episode_number
)
SELECT starts.*, count(date) AS positive_days, max(date) AS last_positive_date
FROM starts
LEFT JOIN positive_lab_days tests
    ON tests.person_id = starts.person_id AND date BETWEEN start_date AND start_date + 60
GROUP BY ALL
