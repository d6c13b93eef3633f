-- uses: countable_visits, members
SELECT countable_visits.*, (visit_start_date - index_date)::INTEGER AS offset_days
FROM countable_visits
JOIN members USING (person_id)
