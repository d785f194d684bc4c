-- Spells out every bed of every pool, and looks each one up.
WITH beds AS (
    SELECT bed_prefix, printf('%s-%03d', bed_prefix, unnest(generate_series(1, bed_count))) AS bed
    FROM bed_pools
), taken AS (
    SELECT bed_prefix, count(*) AS beds FROM beds JOIN ${occupied_beds} o USING (bed) GROUP BY ALL
)
SELECT bed_prefix, site_id, department, bed_count,
       coalesce(beds, 0) AS occupied, bed_count - occupied AS free,
       CASE WHEN bed_count > 0 THEN occupied / bed_count END AS occupancy_rate
FROM bed_pools LEFT JOIN taken USING (bed_prefix)
