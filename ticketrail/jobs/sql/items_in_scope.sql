SELECT line_id, store_key, business_date, check_num, product_key,
       CASE WHEN guest_count IS NULL OR guest_count <= 0 OR channel_name IN ('Delivery', 'To Go Sales', 'Digital')
            THEN count(*) OVER (PARTITION BY store_key, business_date, check_num)
            ELSE guest_count END::INT AS party_size,
       count(*) OVER (PARTITION BY store_key, product_key) AS product_items
FROM items_within_hours
QUALIFY product_items >= 100
