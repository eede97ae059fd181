SELECT day_type, station_name, items_per_labor, count(ticket_minutes) AS items,
       median(ticket_minutes) AS median_ticket_minutes
FROM (SELECT *, unnest(['all', if(holiday = 1, 'holiday', 'non_holiday')]) AS day_type FROM item_labor_efficiency)
WHERE station_minutes > 5 AND (day_type <> 'all' OR items_per_labor < 28)
GROUP BY day_type, station_name, items_per_labor
HAVING items > if(day_type = 'non_holiday', 80, 100)
