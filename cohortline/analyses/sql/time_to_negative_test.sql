-- uses: qualitative_days
SELECT *,
       (negative_date - first_positive_date)::INTEGER AS days_to_negative,
       (SELECT count(*) FROM qualitative_days q
        WHERE q.person_id = tested.person_id AND pcr_ag_pos = 1
          AND (negative_date IS NULL OR date < negative_date)) AS positive_days
FROM (SELECT person_id,
             first_positive AS first_positive_date,
             (SELECT min(date) FROM qualitative_days q
              WHERE q.person_id = members.person_id AND date > first_positive
                AND pcr_ag_neg = 1 AND pcr_ag_pos = 0) AS negative_date
      FROM members
      WHERE first_positive IS NOT NULL) tested
