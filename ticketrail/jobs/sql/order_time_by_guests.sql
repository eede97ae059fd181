WITH points AS (
    SELECT store_key, order_minutes, 'seated_guests' AS curve, seated_guests AS x FROM order_file_job
    UNION ALL SELECT store_key, order_minutes, 'party_size', party_size FROM order_file_job
    UNION ALL SELECT store_key, order_minutes, 'party_size_on_site', party_size FROM order_file_job WHERE off_site = 0
    UNION ALL SELECT store_key, order_minutes, 'party_size_off_site', party_size FROM order_file_job WHERE off_site = 1
    UNION ALL
    SELECT store_key, order_minutes, 'total_orders_party_of_2', total_orders FROM order_file_job WHERE party_size = 2
)
SELECT store_key, curve, x, count(*) AS n_orders, avg(order_minutes) AS mean_minutes
FROM points
WHERE order_minutes IS NOT NULL
GROUP BY ALL
