WITH valid AS (
    SELECT DISTINCT person_id, macrovisit_start_date AS first_day, macrovisit_end_date AS last_day
    FROM microvisits
    WHERE first_day <= last_day
),
openings AS (
    SELECT DISTINCT person_id, first_day AS stay_start
    FROM valid later
    WHERE NOT EXISTS (FROM valid earlier
                      WHERE earlier.person_id = later.person_id
                        AND earlier.first_day < later.first_day
                        AND earlier.last_day >= later.first_day)
)
SELECT valid.person_id,
       stay_start,
       max(last_day) AS stay_end,
       (stay_end - stay_start)::INTEGER AS length_days,
       count(*) AS stays
FROM valid
ASOF JOIN openings ON openings.person_id = valid.person_id AND first_day >= stay_start
GROUP BY valid.person_id, stay_start
