SELECT 'orders' AS basis, store_key, cook_hours, prep_hours, server_hours, count(*) AS n_rows
FROM order_model_features
GROUP BY ALL
UNION ALL
SELECT 'items', store_key, cook_hours, prep_hours, server_hours, count(*)
FROM item_labor_efficiency
GROUP BY ALL
