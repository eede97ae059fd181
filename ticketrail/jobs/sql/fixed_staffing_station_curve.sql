SELECT station_name, items_at_station, count(ticket_minutes) AS items, median(ticket_minutes) AS median_ticket_minutes
FROM item_labor_efficiency
WHERE cook_hours IN (15, 16) AND prep_hours IN (2, 3) AND server_hours IN (21, 22, 23)
GROUP BY ALL
HAVING items > 10
