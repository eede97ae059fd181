"""Key columns for each grain of the data."""

STORE_KEYS = ["store_key"]
STORE_DAY_KEYS = [*STORE_KEYS, "business_date"]
CHECK_KEYS = [*STORE_DAY_KEYS, "check_num"]
ORDER = [*CHECK_KEYS, "order_minute"]
SLOT_KEYS = [*STORE_DAY_KEYS, "time_key"]
LABOR_HOUR_KEYS = [*STORE_DAY_KEYS, "labor_hour"]
STORE_PRODUCT_KEYS = [*STORE_KEYS, "product_key"]
TIME_OF_WEEK_KEYS = [*STORE_KEYS, "day_of_week", "quarter_hour"]

# Check key in the warehouse tables, before the calendar join resolves `date_key` to a date.
WAREHOUSE_CHECK_KEYS = [*STORE_KEYS, "date_key", "check_num"]
