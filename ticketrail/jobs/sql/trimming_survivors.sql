WITH RECURSIVE survivors AS (
    SELECT 0 AS pass, count(*) OVER (PARTITION BY store_key, tier) AS original, * FROM tiered_items
    UNION ALL
    SELECT pass + 1, original, line_id, store_key, tier, category, day_kind, clock_hour, ticket_seconds
    FROM (
        SELECT *, count(*) OVER (PARTITION BY store_key, tier) AS remaining,
               tier = 1 OR count(*) OVER alike >= 150 AS tails_count,
               avg(ticket_seconds) OVER alike AS mean, stddev_pop(ticket_seconds) OVER alike AS sd,
               quantile_cont(ticket_seconds, [0.005, 0.025, 0.05, 0.995]) OVER alike AS edges
        FROM survivors
        WINDOW alike AS (PARTITION BY store_key, tier, category, day_kind, clock_hour)
    )
    WHERE pass < 11 AND 10 * remaining > 7 * original
      AND abs(ticket_seconds - mean) - 2.58 * sd < 1e-6
      AND edges[1] - ticket_seconds < 1e-6 AND ticket_seconds - edges[4] < 1e-6
      AND NOT (tails_count AND mean - 1.96 * sd - edges[2] >= 1e-6 AND edges[2] - ticket_seconds >= 1e-6)
      AND NOT (tails_count AND mean - 1.65 * sd - edges[3] >= 1e-6 AND edges[3] - ticket_seconds >= 1e-6)
)
SELECT * FROM survivors
