WITH listed AS (
    SELECT store_key, 'station_name' AS dimension, station_name AS value FROM repaired_items
    UNION ALL SELECT store_key, 'bottleneck_station', bottleneck_station FROM order_file_job WHERE kept
    UNION ALL SELECT store_key, 'party_size', party_size::VARCHAR FROM order_file_job WHERE kept AND off_site = 0
)
SELECT store_key, dimension, value, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY store_key, dimension) AS share
FROM listed
WHERE value IS NOT NULL
GROUP BY store_key, dimension, value
