WITH tiered AS (
    SELECT *, CASE WHEN holiday = 1 THEN 3
                   WHEN count(*) OVER (PARTITION BY store_key, product_key, is_weekday, clock_hour, holiday) >= 200
                   THEN 1 ELSE 2 END AS tier
    FROM entree_items
    WHERE ticket_seconds >= 60
)
SELECT line_id, store_key, tier, if(tier = 1, product_key::VARCHAR, major_code_name || minor_code_name) AS category,
       if(tier = 3, 'holiday', if(is_weekday = 1, 'weekday', 'weekend')) AS day_kind, clock_hour, ticket_seconds
FROM tiered
WHERE category IS NOT NULL
