-- The shown alert groups per hour.
SELECT alert_hour, sum(alert_records)::BIGINT AS alert_records FROM ${alert_activity} GROUP BY ALL
