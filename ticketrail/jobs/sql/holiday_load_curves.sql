WITH segmented AS (
    SELECT *, if(holiday = 0, 'non_holiday', if(busy, 'busy_holiday', 'other_holiday')) AS segment
    FROM order_file_job LEFT JOIN named_holidays USING (business_date)
    WHERE kept AND (holiday = 0 OR busy IS NOT NULL)
)
SELECT store_key, segment, measure, x, count(*) AS n_orders, avg(order_minutes) AS mean_minutes
FROM segmented UNPIVOT (x FOR measure IN (total_orders, total_items))
GROUP BY ALL
HAVING n_orders > 15
