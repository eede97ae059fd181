SELECT store_key, quantile_cont(cook_hours::DOUBLE, 0.9) AS cook_p90,
       quantile_cont(prep_hours::DOUBLE, 0.9) AS prep_p90, quantile_cont(server_hours::DOUBLE, 0.9) AS server_p90
FROM item_labor_efficiency
GROUP BY store_key
