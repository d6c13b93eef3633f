SELECT location_id, city, state, zip AS postal_code, county
FROM person_location
QUALIFY row_number() OVER (
    PARTITION BY location_id
    ORDER BY city NULLS LAST, state NULLS LAST, zip NULLS LAST, county NULLS LAST) = 1
