-- uses: confirmed_cohort, severity_classes
SELECT ['county', 'state', NULL, 'all'][grouping(state, county) + 1] AS level,
       state,
       county,
       count(*) AS members,
       count(*) FILTER (severity_level = 'Mild') AS mild,
       count(*) FILTER (severity_level = 'Moderate') AS moderate,
       count(*) FILTER (severity_level = 'Severe') AS severe,
       count(*) FILTER (severity_level = 'Death') AS deaths
FROM (SELECT coalesce(nullif(upper(trim(state, ' ')), ''), 'UNKNOWN') AS state,
             coalesce(nullif(upper(trim(county, ' ')), ''), 'UNKNOWN') AS county,
             severity_level
      FROM confirmed_cohort
      JOIN severity_classes USING (person_id))
GROUP BY ROLLUP (state, county)
