-- The newest hundred flow rows of the past week, one column per type.
WITH shown AS (
    SELECT *
    FROM ${flow_by_hour}
    WHERE event_hour >= TIMESTAMPTZ '2026-03-09 06:00:00+00'
    ORDER BY event_hour DESC, event_type
    LIMIT 100
)
SELECT event_hour,
       sum(if(event_type = 'A01_ADMIT', events, 0))::BIGINT AS a01_admit,
       sum(if(event_type = 'A02_TRANSFER', events, 0))::BIGINT AS a02_transfer,
       sum(if(event_type = 'A03_DISCHARGE', events, 0))::BIGINT AS a03_discharge
FROM shown
GROUP BY ALL
