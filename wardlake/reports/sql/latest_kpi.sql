-- Figures derived from the feeds are as new as the clock.
SELECT * REPLACE (
           (SELECT avg_active_triage_acuity FROM ${executive_summary}) AS avg_triage_acuity_active),
       0::DOUBLE AS age_hours, 'fresh' AS status
FROM ${hospital_command_center}
