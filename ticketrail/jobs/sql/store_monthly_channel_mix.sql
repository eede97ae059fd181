SELECT store_key, date_trunc('month', business_date)::DATE AS month_start,
       strftime(business_date, '%B, %Y') AS month_name,
       coalesce(avg(num_orders) FILTER (channel = 'Delivery'), 0) AS delivery,
       coalesce(avg(num_orders) FILTER (channel = 'Digital'), 0) AS digital,
       coalesce(avg(num_orders) FILTER (channel = 'On-Premise'), 0) AS on_premise,
       coalesce(avg(num_orders) FILTER (channel = 'To Go Sales'), 0) AS to_go
FROM daily_channel_totals
GROUP BY ALL
