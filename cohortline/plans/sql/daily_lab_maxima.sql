-- uses: lab_maxima_by_mode
SELECT * EXCLUDE (mode) FROM lab_maxima_by_mode WHERE mode = 'default'
