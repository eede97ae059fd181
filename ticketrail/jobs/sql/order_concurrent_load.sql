WITH order_counts AS (
    SELECT own.last_line_id, count(*) FILTER (other.off_site = 0) AS on_site_orders,
           count(*) FILTER (other.off_site = 1) AS off_site_orders
    FROM kitchen_orders own
    LEFT JOIN kitchen_orders other
      ON other.store_key = own.store_key AND other.business_date = own.business_date
     AND other.check_num <> own.check_num
     AND other.order_start_at <= own.order_minute AND own.order_minute < other.finished_at
    GROUP BY ALL
), item_counts AS (
    SELECT own.last_line_id, count(*) FILTER (other.off_site = 0) AS on_site_items,
           count(*) FILTER (other.off_site = 1) AS off_site_items
    FROM kitchen_orders own
    LEFT JOIN repaired_items other
      ON other.store_key = own.store_key AND other.business_date = own.business_date
     AND other.check_num <> own.check_num
     AND other.order_start_at <= own.order_minute AND own.order_minute < other.repaired_bump_at
    GROUP BY ALL
), guest_counts AS (
    SELECT own.last_line_id, coalesce(sum(party_size), 0)::BIGINT AS seated_guests
    FROM kitchen_orders own
    LEFT JOIN table_occupancy seated
      ON seated.store_key = own.store_key AND seated.business_date = own.business_date
     AND open_at <= own.order_minute AND own.order_minute < close_at
    GROUP BY ALL
)
SELECT store_key, business_date, check_num, order_minute,
       on_site_orders, off_site_orders, on_site_orders + off_site_orders AS total_orders,
       on_site_items, off_site_items, on_site_items + off_site_items AS total_items, seated_guests
FROM kitchen_orders
JOIN order_counts USING (last_line_id) JOIN item_counts USING (last_line_id) JOIN guest_counts USING (last_line_id)
