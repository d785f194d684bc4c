-- Bed ids that no pool accounts for.
WITH beds AS (
    SELECT event_id, department, bed_id, split_part(bed_id, '-', 1) AS bed_prefix,
           regexp_extract(bed_id, '(?s)-(.*)', 1) AS digits
    FROM ${silver_adt}
    WHERE bed_id IS NOT NULL
)
SELECT event_id, beds.department, bed_id,
       CASE WHEN bed_count IS NULL THEN 'unknown_prefix'
            WHEN NOT regexp_full_match(digits, '[0-9]+') THEN 'bad_number'
            WHEN (TRY_CAST(digits AS DOUBLE) BETWEEN 1 AND bed_count) IS NOT TRUE
                THEN 'out_of_range'
       END AS problem
FROM beds LEFT JOIN bed_pools USING (bed_prefix)
WHERE problem IS NOT NULL
