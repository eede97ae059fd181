WITH counted AS (
    SELECT store_key, 'scope' AS stage, 0 AS step FROM kitchen_item_extract
    UNION ALL SELECT store_key, 'scope', 1 FROM items_within_hours
    UNION ALL SELECT store_key, 'scope', 2 FROM items_in_scope
    UNION ALL SELECT store_key, 'ticket_missing', unnest(range(coalesce(fill_step, 13))) FROM ticket_time_imputation
    UNION ALL SELECT store_key, 'table_missing', unnest(range(coalesce(fill_step, 14))) FROM table_minutes_imputation
    UNION ALL SELECT store_key, 'bump_changed', 0 FROM repaired_items WHERE repaired_bump_at IS DISTINCT FROM bumped_at
), stages AS (
    SELECT store_key, unnest(['scope', 'ticket_missing', 'table_missing', 'bump_changed']) AS stage,
           unnest([3, 13, 14, 1]) AS steps
    FROM (SELECT DISTINCT store_key FROM kitchen_item_extract)
)
SELECT store_key, stage, step::INT AS step, count(counted.step) AS items
FROM (SELECT store_key, stage, unnest(range(steps)) AS step FROM stages)
LEFT JOIN counted USING (store_key, stage, step)
GROUP BY ALL
