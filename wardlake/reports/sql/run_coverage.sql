-- Fourteen days for every site.
WITH calendar AS (
    SELECT DISTINCT site_id, DATE '2026-03-03' + unnest(range(14))::INTEGER AS run_date
    FROM job_runs
), runs AS (
    SELECT DISTINCT *, timezone('UTC', started_at)::DATE AS run_date FROM job_runs
), daily AS (
    SELECT site_id, run_date, count(run_id) AS runs,
           count(*) FILTER (result_state = 'SUCCESS') AS successful_runs,
           count(run_id) = 0 AS is_missing
    FROM calendar LEFT JOIN runs USING (site_id, run_date)
    GROUP BY ALL
)
SELECT *, count(*) FILTER (is_missing) OVER (PARTITION BY site_id) AS missing_days FROM daily
