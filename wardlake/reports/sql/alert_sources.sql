-- Live alerts per sending system.
SELECT source, count(*) AS alerts FROM ${live_alerts} GROUP BY ALL
