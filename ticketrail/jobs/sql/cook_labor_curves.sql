WITH points AS (
    SELECT 'cook_hours' AS curve, station_name, round_even((10 * cook_hours)::DOUBLE, 0) / 10 AS x, ticket_minutes
    FROM item_labor_efficiency
    UNION ALL
    SELECT 'items_per_cook', station_name,
           round_even(total_items * 100000000 / (100 * cook_hours)::BIGINT, 0) / 1000000, ticket_minutes
    FROM item_labor_efficiency
    WHERE cook_hours <> 0
)
SELECT curve, station_name, x, count(ticket_minutes) AS items, median(ticket_minutes) AS median_ticket_minutes
FROM points
GROUP BY ALL
HAVING items > 100
