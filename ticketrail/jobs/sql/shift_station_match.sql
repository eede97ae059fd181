WITH keywords AS (
    SELECT store_key, station_name, contains(station_name, ' / ') AS combined,
           unnest(string_split(
               replace(replace(replace(lower(station_name), 'broiler', 'broil'), 'sandwich', 'sand'), 'apps', 'app'),
               ' / '
           )) AS keyword
    FROM (SELECT DISTINCT store_key, station_name FROM kitchen_lines WHERE station_name <> 'KMEXPO')
), matches AS (
    SELECT DISTINCT shift_id, station_name, store_key, employee_key, combined
    FROM labor_shifts JOIN keywords USING (store_key)
    WHERE keyword <> '' AND contains(lower(location_name), keyword)
)
SELECT shift_id, station_name, store_key, employee_key,
       station_name = max(station_name) OVER (PARTITION BY shift_id) AS is_primary
FROM matches
WHERE NOT combined
UNION ALL
SELECT shift_id, min(station_name), store_key, employee_key, true
FROM matches
GROUP BY shift_id, store_key, employee_key
HAVING bool_and(combined)
