-- The widest acceptable range of each set that has canonical units through any version.
SELECT concept_set_name,
       min(min_acceptable_value) FILTER (NOT isnan(min_acceptable_value)) AS lower_bound,
       max(max_acceptable_value) FILTER (NOT isnan(max_acceptable_value)) AS upper_bound
FROM canonical_units
JOIN concept_set_members USING (codeset_id)
WHERE concept_set_name IS NOT NULL
GROUP BY concept_set_name
