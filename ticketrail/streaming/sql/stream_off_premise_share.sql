SELECT store_key, date_trunc('month', business_date)::DATE AS month_start,
       sum(if(channel_type = 'Off-Premise', num_orders, 0))::BIGINT AS off_orders,
       sum(num_orders)::BIGINT AS all_orders,
       sum(if(channel_type = 'Off-Premise', sales_amt, 0))::DECIMAL(28, 2) AS off_sales,
       sum(sales_amt)::DECIMAL(28, 2) AS all_sales,
       off_orders / nullif(all_orders, 0) AS order_share
FROM daily_channel_totals
GROUP BY store_key, month_start
