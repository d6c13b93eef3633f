-- uses: members, persons
WITH imputed AS (
    SELECT person_id,
           index_date,
           if(max_num_shift_days = '', '0', replace(lower(max_num_shift_days), 'na', '0')) AS shift,
           try(make_date(year_of_birth,
                         coalesce(nullif(month_of_birth, 0), 7),
                         coalesce(nullif(day_of_birth, 0), 1))) AS born
    FROM members
    JOIN site_manifest USING (data_partner_id)
    JOIN persons USING (person_id)
),
bounded AS (
    SELECT *,
           if(born BETWEEN DATE '1902-01-01' AND DATE '2025-01-01' + (
                  SELECT coalesce(max(try_cast(trim(shift) AS INTEGER)), 0)
                  FROM imputed WHERE regexp_full_match(trim(shift), '[+-]?[0-9]+')),
              born, NULL) AS date_of_birth,
           year(index_date) - year(born) AS years
    FROM imputed
)
SELECT person_id,
       shift AS max_num_shift_days,
       date_of_birth,
       years - (index_date < date_of_birth + to_years(years::INTEGER))::INTEGER AS age_at_covid
FROM bounded
