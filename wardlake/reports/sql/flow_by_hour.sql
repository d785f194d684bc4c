-- Events per hour and type.
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_ts))) AS event_hour, event_type,
       count(*) AS events
FROM ${silver_adt}
GROUP BY ALL
