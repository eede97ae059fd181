SELECT store_key,
       (row_number() OVER (PARTITION BY store_key
                           ORDER BY off_site_orders DESC NULLS LAST, off_site_items DESC NULLS LAST, time_label)
        - 1)::INT AS peak_rank,
       time_label, off_site_orders, off_site_items
FROM labeled_demand_slots
QUALIFY peak_rank <= 5
