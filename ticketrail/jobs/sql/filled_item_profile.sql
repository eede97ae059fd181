SELECT store_key, column_name, count(*) AS n_rows, count(*) - count(amount) AS n_nulls,
       count(DISTINCT amount) AS n_distinct, min(amount) AS min_value, max(amount) AS max_value
FROM filled_items_job
UNPIVOT INCLUDE NULLS (amount FOR column_name IN (party_size, quarter_hour, ticket_seconds, table_minutes,
                                                  on_site_orders, off_site_orders, on_site_items, off_site_items,
                                                  seated_guests))
GROUP BY ALL
