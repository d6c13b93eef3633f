-- uses: merged_hospital_stays, persons
WITH bed_days AS (
    SELECT *,
           unnest(generate_series(greatest(stay_start, DATE '2018-01-01'),
                                  least(stay_end, run_date), INTERVAL 1 DAY))::DATE AS census_date
    FROM merged_hospital_stays
    JOIN persons USING (person_id)
    JOIN site_manifest USING (data_partner_id)
    WHERE run_date IS NOT NULL
)
SELECT data_partner_id,
       census_date,
       count(*) AS patients,
       count(*) FILTER (census_date = stay_start) AS admissions,
       count(*) FILTER (census_date = stay_end) AS discharges,
       count(*) FILTER (census_date BETWEEN first_strong_covid_hospitalization_start_date
                                        AND first_strong_covid_hospitalization_end_date
                     OR census_date BETWEEN first_weak_covid_hospitalization_start_date
                                        AND first_weak_covid_hospitalization_end_date)
           AS covid_patients
FROM bed_days
LEFT JOIN covid_episodes USING (person_id)
GROUP BY data_partner_id, census_date
