SELECT store_key, business_date, channel, channel_type,
       sum(num_orders)::BIGINT AS num_orders, sum(sales_amt)::DECIMAL(28, 2) AS sales_amt
FROM regular_channel_orders
GROUP BY ALL
