SELECT * FROM repaired_items
WHERE coalesce(major_code_name, '') NOT IN ('APPETIZERS', 'Appetizers') AND minor_code_name IS DISTINCT FROM 'MODIFIERS'
