WITH times AS (
    SELECT *, if(scope = 'regular', 'load', 'bottleneck') AS variant FROM weekly_load_profile WHERE scope <> 'all_days'
), features AS (
    SELECT variant, store_key, day_of_week, quarter_hour,
           unnest(['total_items', 'total_orders', 'seated_guests']) AS feature,
           unnest([total_items, total_orders, seated_guests]) AS value
    FROM times
    UNION ALL
    SELECT variant, store_key, day_of_week, quarter_hour, 'station:' || station_name,
           coalesce(if(variant = 'load', mean_items / nullif(total_items, 0),
                       mean_bottleneck_orders / nullif(total_orders, 0)), 0)
    FROM times JOIN weekly_station_profile USING (scope, store_key, day_of_week, quarter_hour)
)
SELECT *, if(stddev_pop(value) OVER alike < 1e-9, 0, (value - avg(value) OVER alike) / stddev_pop(value) OVER alike)
          AS scaled
FROM features
WHERE variant = 'load' OR feature <> 'seated_guests'
WINDOW alike AS (PARTITION BY variant, store_key, feature)
