SELECT grain, area_name, date_trunc(grain, business_date)::DATE AS period_start,
       coalesce(avg(num_orders) FILTER (channel = 'Delivery'), 0) AS delivery,
       coalesce(avg(num_orders) FILTER (channel = 'Digital'), 0) AS digital,
       coalesce(avg(num_orders) FILTER (channel = 'On-Premise'), 0) AS on_premise,
       coalesce(avg(num_orders) FILTER (channel = 'To Go Sales'), 0) AS to_go
FROM (SELECT *, unnest(['day', 'month']) AS grain FROM area_channel_totals)
GROUP BY ALL
