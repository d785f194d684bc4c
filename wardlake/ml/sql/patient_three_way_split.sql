-- A fifth of the patients each for test and validation.
SELECT * EXCLUDE (draw),
       CASE WHEN draw < 0.2 THEN 'test' WHEN draw < 0.4 THEN 'validation' ELSE 'train' END AS split
FROM ${patient_draws}
