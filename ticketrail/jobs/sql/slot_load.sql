SELECT store_key, business_date, time_key, slot_start, quarter_hour, day_of_week, holiday,
       count(*) FILTER (kind = 'order' AND off_site = 0) AS on_site_orders,
       count(*) FILTER (kind = 'order' AND off_site = 1) AS off_site_orders,
       count(*) FILTER (kind = 'order') AS total_orders,
       count(*) FILTER (kind = 'item' AND off_site = 0) AS on_site_items,
       count(*) FILTER (kind = 'item' AND off_site = 1) AS off_site_items,
       count(*) FILTER (kind = 'item') AS total_items,
       coalesce(sum(party_size), 0)::BIGINT AS seated_guests
FROM slot_overlaps
GROUP BY ALL
