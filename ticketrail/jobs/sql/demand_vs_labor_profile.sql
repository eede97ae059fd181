SELECT scope, (isodow(business_date) - 1)::INT AS day_of_week, full_hour,
       dayname(business_date) || ' ' || full_hour || ':00' AS time_label, count(*) AS items,
       avg(order_minutes) AS mean_order_minutes, avg(ticket_minutes) AS mean_ticket_minutes,
       avg(cook_minutes) AS mean_cook_minutes, avg(total_items) AS mean_total_items,
       avg(items_at_station) AS mean_items_at_station, avg(cook_hours)::DOUBLE AS mean_cook_hours,
       avg(labor_at_station) AS mean_labor_at_station
FROM (SELECT *, unnest(['all', 'station:' || station_name]) AS scope FROM item_labor_efficiency)
WHERE full_hour >= 10
GROUP BY ALL
