WITH known AS (
    SELECT * FROM labeled_demand_slots WHERE day_number IS NOT NULL
), grid AS (
    SELECT store_key, unnest((SELECT list(DISTINCT {'time_label': time_label, 'day_number': day_number}) FROM known),
                             recursive := true)
    FROM (SELECT DISTINCT store_key FROM known)
)
SELECT store_key, time_label, day_number, coalesce(avg(off_site_items), 0) AS off_site_items
FROM grid LEFT JOIN known USING (store_key, time_label, day_number)
GROUP BY ALL
