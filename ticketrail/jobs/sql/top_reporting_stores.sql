SELECT store_key, row_number() OVER (ORDER BY count(*) DESC, store_key)::INT AS place, count(*) AS n_rows
FROM daily_channel_totals
GROUP BY store_key
QUALIFY place <= 100
