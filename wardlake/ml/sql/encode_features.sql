-- Z-scores and indicator strings, from the filled training side.
WITH filled AS ${impute_features},
train AS (
    SELECT * FROM filled WHERE split = 'train'
)
SELECT event_id, split,
       (age - (SELECT avg(age) FROM train))
           / (SELECT coalesce(nullif(stddev_pop(age), 0), 1) FROM train)
           AS age,
       (systolic_bp - (SELECT avg(systolic_bp) FROM train))
           / (SELECT coalesce(nullif(stddev_pop(systolic_bp), 0), 1) FROM train)
           AS systolic_bp,
       (diastolic_bp - (SELECT avg(diastolic_bp) FROM train))
           / (SELECT coalesce(nullif(stddev_pop(diastolic_bp), 0), 1) FROM train)
           AS diastolic_bp,
       (heart_rate - (SELECT avg(heart_rate) FROM train))
           / (SELECT coalesce(nullif(stddev_pop(heart_rate), 0), 1) FROM train)
           AS heart_rate,
       (respiratory_rate - (SELECT avg(respiratory_rate) FROM train))
           / (SELECT coalesce(nullif(stddev_pop(respiratory_rate), 0), 1) FROM train)
           AS respiratory_rate,
       (temperature_c - (SELECT avg(temperature_c) FROM train))
           / (SELECT coalesce(nullif(stddev_pop(temperature_c), 0), 1) FROM train)
           AS temperature_c,
       (spo2 - (SELECT avg(spo2) FROM train))
           / (SELECT coalesce(nullif(stddev_pop(spo2), 0), 1) FROM train)
           AS spo2,
       (gcs_total - (SELECT avg(gcs_total) FROM train))
           / (SELECT coalesce(nullif(stddev_pop(gcs_total), 0), 1) FROM train)
           AS gcs_total,
       (pain_score - (SELECT avg(pain_score) FROM train))
           / (SELECT coalesce(nullif(stddev_pop(pain_score), 0), 1) FROM train)
           AS pain_score,
       (num_prior_visits - (SELECT avg(num_prior_visits) FROM train))
           / (SELECT coalesce(nullif(stddev_pop(num_prior_visits), 0), 1) FROM train)
           AS num_prior_visits,
       (arrival_hour - (SELECT avg(arrival_hour) FROM train))
           / (SELECT coalesce(nullif(stddev_pop(arrival_hour), 0), 1) FROM train)
           AS arrival_hour,
       (shock_index - (SELECT avg(shock_index) FROM train))
           / (SELECT coalesce(nullif(stddev_pop(shock_index), 0), 1) FROM train)
           AS shock_index,
       (SELECT coalesce(string_agg(if(seen = arrival_mode, '1', '0'), '' ORDER BY seen), '')
           FROM (SELECT DISTINCT arrival_mode AS seen FROM train WHERE seen IS NOT NULL))
           AS arrival_mode_onehot,
       (SELECT coalesce(string_agg(if(seen = arrival_day, '1', '0'), '' ORDER BY seen), '')
           FROM (SELECT DISTINCT arrival_day AS seen FROM train WHERE seen IS NOT NULL))
           AS arrival_day_onehot,
       (SELECT coalesce(string_agg(if(seen = sex, '1', '0'), '' ORDER BY seen), '')
           FROM (SELECT DISTINCT sex AS seen FROM train WHERE seen IS NOT NULL))
           AS sex_onehot
FROM filled
