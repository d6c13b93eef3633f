SELECT *, min(load_date) OVER (PARTITION BY measurement_id) AS first_load_date
FROM measurement
QUALIFY row_number() OVER (PARTITION BY measurement_id ORDER BY load_date DESC) = 1
