WITH stages(stage, n_rows, total) AS (
    SELECT 'schedule_extract', count(*), sum(length(location_name)) FROM schedule_extract
    UNION ALL SELECT 'category_labor_extract', count(*), sum(labor_hours) FROM category_labor_extract
    UNION ALL SELECT 'cook_labor_extract', count(*), sum(labor_minutes) FROM cook_labor_extract
    UNION ALL SELECT 'shift_station_match', count(*), 0 FROM shift_station_match
    UNION ALL SELECT 'station_item_counts', count(*), sum(items_at_station) FROM station_item_counts
    UNION ALL SELECT 'station_labor_hours', count(*), sum(primary_minutes) FROM station_labor_hours
    UNION ALL SELECT 'item_labor_efficiency', count(*), sum(station_minutes) FROM item_labor_efficiency
    UNION ALL SELECT 'station_median_times', count(*), sum(items) FROM station_median_times
    UNION ALL SELECT 'fixed_staffing_station_curve', count(*), sum(items) FROM fixed_staffing_station_curve
    UNION ALL SELECT 'cook_labor_curves', count(*), sum(items) FROM cook_labor_curves
    UNION ALL SELECT 'station_labor_curve', count(*), sum(items) FROM station_labor_curve
    UNION ALL SELECT 'items_per_labor_curve', count(*), sum(items) FROM items_per_labor_curve
    UNION ALL SELECT 'store_items_per_labor_curve', count(*), sum(items) FROM store_items_per_labor_curve
    UNION ALL SELECT 'demand_vs_labor_profile', count(*), sum(items) FROM demand_vs_labor_profile
    UNION ALL SELECT 'overloaded_items', count(*), sum(station_minutes) FROM overloaded_items
    UNION ALL SELECT 'store_labor_clusters', count(*), 0 FROM store_peak_labor
)
SELECT stage, n_rows, coalesce(total, 0)::DECIMAL(38, 2) AS control_total FROM stages
