-- The mean is taken to two decimals in whole numbers, so that a half goes up exactly.
WITH recent AS (
    SELECT * FROM ${hourly_admissions} QUALIFY ts >= max(ts) OVER () - INTERVAL 5 HOUR
), mean AS (
    SELECT max(ts) AS anchor, ((200 * sum(admissions) + count(*)) // (2 * count(*))) / 100 AS value
    FROM recent
)
SELECT anchor + to_hours(unnest(range(1, 13))) AS forecast_hour,
       value AS estimated_admissions_per_hour,
       '6-hour observed moving-average baseline (synthetic demo)' AS method
FROM mean
