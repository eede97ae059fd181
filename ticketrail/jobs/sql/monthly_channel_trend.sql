WITH amounts AS (
    SELECT *, unnest(['orders', 'sales']) AS measure, unnest([num_orders::DOUBLE, sales_amt::DOUBLE]) AS amount
    FROM daily_channel_totals
    WHERE business_date BETWEEN '2017-01-01' AND '2019-06-30'
), means AS (
    SELECT measure, date_trunc('month', business_date)::DATE AS month_start,
           strftime(business_date, '%B, %Y') AS month_name,
           coalesce(avg(amount) FILTER (channel = 'Delivery'), 0) AS delivery,
           coalesce(avg(amount) FILTER (channel = 'Digital'), 0) AS digital,
           coalesce(avg(amount) FILTER (channel = 'On-Premise'), 0) AS on_premise,
           coalesce(avg(amount) FILTER (channel = 'To Go Sales'), 0) AS to_go
    FROM amounts
    GROUP BY ALL
)
SELECT *, to_go / nullif(delivery + digital + on_premise + to_go, 0) AS to_go_share FROM means
