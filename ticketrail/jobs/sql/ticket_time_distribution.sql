SELECT store_key, tier, category, day_kind, clock_hour, count(*) AS items,
       avg(ticket_seconds) AS mean_seconds, stddev_pop(ticket_seconds) AS sd_seconds,
       min(ticket_seconds) AS min_seconds, max(ticket_seconds) AS max_seconds,
       quantile_cont(ticket_seconds, 0.005) AS p0_5, quantile_cont(ticket_seconds, 0.025) AS p2_5,
       quantile_cont(ticket_seconds, 0.05) AS p5, quantile_cont(ticket_seconds, 0.95) AS p95,
       quantile_cont(ticket_seconds, 0.975) AS p97_5, quantile_cont(ticket_seconds, 0.995) AS p99_5
FROM tiered_items
GROUP BY ALL
