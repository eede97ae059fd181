SELECT store_key, business_date, area_name,
       if(channel_name IN ('Dining Room', 'Bar', 'Bar Dining', 'Patio'), 'On-Premise', channel_name) AS channel,
       if(channel_name IN ('Delivery', 'Digital', 'To Go Sales'), 'Off-Premise', 'On-Premise') AS channel_type,
       coalesce(num_orders, 0) AS num_orders, coalesce(sales_amt, 0) AS sales_amt
FROM daily_channel_orders
WHERE coalesce(dessert_only_checks, 0) = 0 AND channel_name NOT IN ('Banquet', 'Café')
