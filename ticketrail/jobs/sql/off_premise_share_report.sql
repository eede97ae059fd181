WITH figures AS (
    SELECT store_key,
           coalesce(avg(num_orders) FILTER (away), 0) AS off_orders,
           coalesce(avg(num_orders) FILTER (NOT away), 0) AS on_orders,
           coalesce(avg(sales_amt::DOUBLE) FILTER (away), 0) AS off_sales,
           coalesce(avg(sales_amt::DOUBLE) FILTER (NOT away), 0) AS on_sales,
           sum(if(away, num_orders, 0)) / nullif(sum(num_orders), 0) AS order_share_of_sums,
           sum(if(away, sales_amt, 0))::DOUBLE / nullif(sum(sales_amt), 0) AS sales_share_of_sums
    FROM (SELECT *, channel_type = 'Off-Premise' AS away FROM daily_channel_totals)
    GROUP BY store_key
)
SELECT store_key, off_orders, on_orders, off_sales, on_sales,
       off_orders / nullif(off_orders + on_orders, 0) AS order_share,
       off_sales / nullif(off_sales + on_sales, 0) AS sales_share, order_share_of_sums, sales_share_of_sums
FROM figures
