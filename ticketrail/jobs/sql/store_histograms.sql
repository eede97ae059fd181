WITH measured AS (
    SELECT store_key, 'ticket_seconds' AS measure, 200 AS bins, ticket_seconds AS amount FROM entree_items
    UNION ALL SELECT store_key, 'order_seconds', 100, order_seconds FROM order_file_job
    UNION ALL SELECT store_key, 'party_size', 25, party_size FROM order_file_job WHERE kept AND off_site = 0
), ranged AS (
    SELECT *, min(amount) OVER alike AS low, max(amount) OVER alike AS high
    FROM measured
    WHERE amount IS NOT NULL
    WINDOW alike AS (PARTITION BY store_key, measure)
), binned AS (
    SELECT *, CASE WHEN low = high THEN 0 WHEN amount = high THEN bins - 1
                   ELSE floor((amount - low) * bins / (high - low)) END::INT AS bin
    FROM ranged
)
SELECT store_key, measure, bin, low + bin * (high - low) / bins AS bin_low,
       low + (bin + 1) * (high - low) / bins AS bin_high, count(*) AS n_values
FROM binned
GROUP BY ALL
