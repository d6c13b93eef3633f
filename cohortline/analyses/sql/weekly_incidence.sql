-- uses: members
WITH entries AS (
    SELECT data_partner_id, date_trunc('week', index_date)::DATE AS week_start, person_id
    FROM members
    JOIN site_manifest USING (data_partner_id)
    WHERE index_date >= DATE '2018-01-01' AND index_date < run_date + 730
),
weeks AS (
    SELECT data_partner_id,
           unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
               AS week_start
    FROM entries
    GROUP BY data_partner_id
)
SELECT data_partner_id,
       week_start,
       count(person_id) AS new_members,
       (sum(new_members) OVER curve)::BIGINT AS cumulative_members,
       avg(new_members) OVER (curve ROWS 3 PRECEDING) AS average_4_weeks
FROM weeks
LEFT JOIN entries USING (data_partner_id, week_start)
GROUP BY data_partner_id, week_start
WINDOW curve AS (PARTITION BY data_partner_id ORDER BY week_start)
