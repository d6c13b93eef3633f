-- The daily maxima as columns, with the best BMI where it is acceptable.
-- uses: lab_maxima_by_mode
WITH wide AS (
    SELECT mode,
           person_id,
           date,
           max(value) FILTER (indicator_prefix = 'HEIGHT') AS height,
           max(unit) FILTER (indicator_prefix = 'HEIGHT') AS height_unit,
           max(value) FILTER (indicator_prefix = 'WEIGHT') AS weight,
           max(unit) FILTER (indicator_prefix = 'WEIGHT') AS weight_unit,
           max(value) FILTER (indicator_prefix = 'CREATININE') AS creatinine,
           max(unit) FILTER (indicator_prefix = 'CREATININE') AS creatinine_unit,
           max(value) FILTER (indicator_prefix = 'CRP') AS crp,
           max(unit) FILTER (indicator_prefix = 'CRP') AS crp_unit,
           max(value) FILTER (indicator_prefix = 'BASE_EXCESS') AS base_excess,
           max(unit) FILTER (indicator_prefix = 'BASE_EXCESS') AS base_excess_unit,
           max(value) FILTER (indicator_prefix = 'RESP_RATE') AS resp_rate,
           max(unit) FILTER (indicator_prefix = 'RESP_RATE') AS resp_rate_unit,
           max(value) FILTER (indicator_prefix = 'BMI') AS reported,
           max(unit) FILTER (indicator_prefix = 'BMI') AS bmi_unit
    FROM lab_maxima_by_mode
    GROUP BY mode, person_id, date
),
bmi_sets AS (
    SELECT * FROM concept_catalog
    WHERE indicator_prefix = 'BMI' AND is_qual = 0 AND contains(domain, 'measurement')
)
SELECT * EXCLUDE (reported),
       if(reported > 0, reported, weight / nullif(height * height, 0)) AS bmi,
       if(reported > 0, 'reported', 'calculated') AS bmi_source,
       if(bmi BETWEEN lowest AND highest, round(bmi), NULL) AS bmi_rounded,
       (bmi_rounded >= 30)::INTEGER AS obesity
FROM (SELECT *,
             (SELECT min(lower_bound) FROM bmi_sets) AS lowest,
             (SELECT max(upper_bound) FROM bmi_sets) AS highest
      FROM wide)
