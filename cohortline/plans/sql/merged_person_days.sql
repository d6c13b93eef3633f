-- uses: qualitative_days, quantitative_days, plausible_deaths
SELECT person_id, date, max(COLUMNS(* EXCLUDE (person_id, date)))
FROM (SELECT *
      FROM (SELECT DISTINCT person_id, visit_start_date AS date FROM microvisits)
      FULL JOIN (SELECT * EXCLUDE (source_table) RENAME (fact_date AS date) FROM domain_days)
          USING (person_id, date)
      FULL JOIN qualitative_days USING (person_id, date)
      FULL JOIN quantitative_days USING (person_id, date, obesity)
      FULL JOIN plausible_deaths USING (person_id, date))
GROUP BY person_id, date
