SELECT store_key, holiday_name, total_items, busy, count(*) AS n_orders, avg(order_minutes) AS mean_minutes
FROM order_file_job JOIN named_holidays USING (business_date)
WHERE kept
GROUP BY ALL
