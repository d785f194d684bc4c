-- Each site's ten newest runs.
SELECT site_id,
       row_number() OVER (site ORDER BY started_at DESC, run_id DESC)::INTEGER AS position,
       run_id, started_at, result_state,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
       (epoch_us(TIMESTAMPTZ '2026-03-16 06:00:00+00')
           - max(epoch_us(ended_at)) FILTER (result_state = 'SUCCESS') OVER site) / 3600e6
           AS hours_since_success
FROM (SELECT DISTINCT * FROM job_runs)
WINDOW site AS (PARTITION BY site_id)
QUALIFY position <= 10
