"""Schemas for the warehouse tables and the intermediate tables shared between jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
HOURS = DecimalType(18, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of the schema with the given columns appended."""
    return StructType([*schema, *_build_schema(**columns)])


WAREHOUSE_SCHEMAS = {
    "kitchen_lines": _build_schema(
        line_id=BIGINT,
        store_key=BIGINT,
        date_key=BIGINT,
        time_key=INT,
        check_num=BIGINT,
        product_key=BIGINT,
        station_name=TEXT,
        course_name=TEXT,
        employee_key=BIGINT,
        sent_time=INT,
        order_start_at=TIMESTAMP_NTZ,
        normal_at=TIMESTAMP_NTZ,
        cooking_at=TIMESTAMP_NTZ,
        bumped_at=TIMESTAMP_NTZ,
        loaded_on=DATE,
    ),
    "guest_checks": _build_schema(
        txn_id=BIGINT,
        store_key=BIGINT,
        date_key=BIGINT,
        check_num=BIGINT,
        channel_name=TEXT,
        guest_count=INT,
        table_open_minutes=INT,
        open_hour=INT,
        open_minute=INT,
        close_hour=INT,
        close_minute=INT,
    ),
    "employee_meals": _build_schema(
        store_key=BIGINT, date_key=BIGINT, check_num=BIGINT, employee_key=BIGINT
    ),
    "labor_shifts": _build_schema(
        shift_id=BIGINT,
        store_key=BIGINT,
        date_key=BIGINT,
        employee_key=BIGINT,
        employee_num=BIGINT,
        shift_name=TEXT,
        job_name=TEXT,
        labor_category=TEXT,
        location_name=TEXT,
        schedule_start=TIMESTAMP_NTZ,
        schedule_end=TIMESTAMP_NTZ,
        actual_start=TIMESTAMP_NTZ,
        actual_end=TIMESTAMP_NTZ,
    ),
    "employee_labor": _build_schema(
        store_key=BIGINT,
        date_key=BIGINT,
        labor_hour=INT,
        employee_key=BIGINT,
        job_name=TEXT,
        labor_category=TEXT,
        labor_minutes=INT,
    ),
    "category_labor": _build_schema(
        store_key=BIGINT,
        date_key=BIGINT,
        labor_category=TEXT,
        hour_label=TEXT,
        labor_hours=DecimalType(9, 2),
    ),
    "daily_channel_orders": _build_schema(
        store_key=BIGINT,
        business_date=DATE,
        channel_name=TEXT,
        area_name=TEXT,
        dessert_only_checks=INT,
        num_orders=BIGINT,
        sales_amt=DecimalType(18, 2),
    ),
    "store_demand_slots": _build_schema(
        store_key=BIGINT,
        day_name=TEXT,
        slot_time=TEXT,
        full_hour=INT,
        quarter_hour=DOUBLE,
        on_site_items=DOUBLE,
        off_site_items=DOUBLE,
        off_site_orders=DOUBLE,
    ),
    "stores": _build_schema(
        store_key=BIGINT, productive_sqft=DOUBLE, productive_seats=INT
    ),
    "operating_hours": _build_schema(
        store_key=BIGINT, day_name=TEXT, open_clock=DOUBLE, close_clock=DOUBLE
    ),
    "calendar_days": _build_schema(
        date_key=BIGINT, business_date=DATE, holiday_desc=TEXT
    ),
    "menu_products": _build_schema(
        product_key=BIGINT,
        product_name=TEXT,
        major_code_name=TEXT,
        minor_code_name=TEXT,
    ),
}

# Schema of the item extract output and item files. Each row is one product at one station on one check.
ITEMS_SCHEMA = _build_schema(
    line_id=BIGINT,
    store_key=BIGINT,
    date_key=BIGINT,
    business_date=DATE,
    check_num=BIGINT,
    time_key=INT,
    start_time=INT,
    product_key=BIGINT,
    major_code_name=TEXT,
    minor_code_name=TEXT,
    course_name=TEXT,
    station_name=TEXT,
    channel_name=TEXT,
    guest_count=INT,
    table_open_minutes=INT,
    open_hour=INT,
    open_minute=INT,
    holiday_desc=TEXT,
    sent_time=INT,
    order_start_at=TIMESTAMP_NTZ,
    normal_at=TIMESTAMP_NTZ,
    cooking_at=TIMESTAMP_NTZ,
    bumped_at=TIMESTAMP_NTZ,
    ticket_time=BIGINT,
    cook_time=BIGINT,
    order_time=BIGINT,
)

_LOAD_FIELDS = {
    "on_site_orders": BIGINT,
    "off_site_orders": BIGINT,
    "total_orders": BIGINT,
    "on_site_items": BIGINT,
    "off_site_items": BIGINT,
    "total_items": BIGINT,
    "seated_guests": BIGINT,
}

FILLED_ITEMS_SCHEMA = _build_schema(
    line_id=BIGINT,
    store_key=BIGINT,
    business_date=DATE,
    check_num=BIGINT,
    order_minute=TIMESTAMP_NTZ,
    product_key=BIGINT,
    major_code_name=TEXT,
    minor_code_name=TEXT,
    station_name=TEXT,
    quarter_hour=DOUBLE,
    day_of_week=INT,
    holiday=INT,
    off_site=INT,
    party_size=INT,
    ticket_seconds=DOUBLE,
    repaired_bump_at=TIMESTAMP_NTZ,
    table_minutes=DOUBLE,
    on_site_orders=BIGINT,
    off_site_orders=BIGINT,
    on_site_items=BIGINT,
    off_site_items=BIGINT,
    seated_guests=BIGINT,
)

# Downstream jobs need these extra columns to reconstruct orders and dining tables from the stored items.
STORED_FILLED_ITEMS_SCHEMA = extend_schema(
    FILLED_ITEMS_SCHEMA,
    time_key=INT,
    order_start_at=TIMESTAMP_NTZ,
    open_hour=INT,
    open_minute=INT,
)

# Full item file schema: all extracted, repaired and derived columns.
LABELED_ITEMS_SCHEMA = extend_schema(
    StructType(
        [
            *ITEMS_SCHEMA,
            *(
                field
                for field in FILLED_ITEMS_SCHEMA
                if field.name not in ITEMS_SCHEMA.names
            ),
        ]
    ),
    slot_label=TEXT,
    half_hour=DOUBLE,
    clock_hour=INT,
    slot_start=TIMESTAMP_NTZ,
    half_hour_start=TIMESTAMP_NTZ,
    day_name=TEXT,
    iso_week=INT,
    is_weekday=INT,
    has_class=BooleanType(),
    time_class=INT,
)

PUNCHES_SCHEMA = _build_schema(
    shift_id=BIGINT,
    store_key=BIGINT,
    date_key=BIGINT,
    employee_num=BIGINT,
    location_name=TEXT,
    actual_start=TIMESTAMP_NTZ,
    actual_end=TIMESTAMP_NTZ,
)

SLOT_LOAD_SCHEMA = _build_schema(
    store_key=BIGINT,
    business_date=DATE,
    time_key=INT,
    slot_start=TIMESTAMP_NTZ,
    quarter_hour=DOUBLE,
    day_of_week=INT,
    holiday=INT,
    **_LOAD_FIELDS,
)

SLOT_STATION_LOAD_SCHEMA = _build_schema(
    store_key=BIGINT,
    business_date=DATE,
    time_key=INT,
    station_name=TEXT,
    open_items=BIGINT,
    bottleneck_orders=BIGINT,
)

TIME_CLASSES_SCHEMA = _build_schema(
    store_key=BIGINT,
    day_of_week=INT,
    quarter_hour=DOUBLE,
    total_items=DOUBLE,
    total_orders=DOUBLE,
    time_class=INT,
)

TIMED_ORDERS_SCHEMA = _build_schema(
    order_id=BIGINT,
    store_key=BIGINT,
    business_date=DATE,
    check_num=BIGINT,
    order_minute=TIMESTAMP_NTZ,
    order_start_at=TIMESTAMP_NTZ,
    day_of_week=INT,
    quarter_hour=DOUBLE,
    clock_hour=INT,
    holiday=INT,
    off_site=INT,
    party_size=INT,
    bottleneck_station=TEXT,
    order_seconds=BIGINT,
    order_minutes=DOUBLE,
    kept=BooleanType(),
    **_LOAD_FIELDS,
)

STATION_ITEMS_SCHEMA = _build_schema(
    line_id=BIGINT,
    store_key=BIGINT,
    business_date=DATE,
    full_hour=INT,
    holiday=INT,
    check_num=BIGINT,
    product_key=BIGINT,
    station_name=TEXT,
    sent_time=INT,
    ticket_time=BIGINT,
    cook_time=BIGINT,
    order_time=BIGINT,
    items_at_station=BIGINT,
    total_items=BIGINT,
)

SCHEDULE_SCHEMA = _build_schema(
    shift_id=BIGINT,
    business_date=DATE,
    store_key=BIGINT,
    employee_key=BIGINT,
    employee_num=BIGINT,
    shift_name=TEXT,
    job_name=TEXT,
    labor_category=TEXT,
    location_name=TEXT,
    schedule_start=TIMESTAMP_NTZ,
    schedule_end=TIMESTAMP_NTZ,
    start_hour=INT,
    end_hour=INT,
)

CATEGORY_LABOR_SCHEMA = _build_schema(
    store_key=BIGINT,
    business_date=DATE,
    labor_category=TEXT,
    hour_label=TEXT,
    labor_hour=INT,
    labor_hours=DecimalType(9, 2),
)

COOK_LABOR_SCHEMA = _build_schema(
    store_key=BIGINT,
    business_date=DATE,
    labor_hour=INT,
    employee_key=BIGINT,
    job_name=TEXT,
    labor_category=TEXT,
    labor_minutes=INT,
)

ORDER_FEATURES_SCHEMA = _build_schema(
    order_id=BIGINT,
    store_key=BIGINT,
    business_date=DATE,
    period=TEXT,
    day_of_week=INT,
    quarter_hour=DOUBLE,
    holiday=INT,
    order_seconds=BIGINT,
    long_order=INT,
    on_site_orders=BIGINT,
    off_site_orders=BIGINT,
    on_site_items=BIGINT,
    off_site_items=BIGINT,
    total_items=BIGINT,
    seated_guests=BIGINT,
    party_size=INT,
    cook_hours=HOURS,
    prep_hours=HOURS,
    server_hours=HOURS,
    all_category_hours=HOURS,
    all_station_hours=DOUBLE,
)

# `labor` maps the exact name of each of the store's labor variables to its hours.
STORED_ORDER_FEATURES_SCHEMA = extend_schema(
    ORDER_FEATURES_SCHEMA, order_minute=TIMESTAMP_NTZ, labor=MapType(TEXT, DOUBLE)
)

SCORED_ORDERS_SCHEMA = _build_schema(
    order_id=BIGINT,
    store_key=BIGINT,
    period=TEXT,
    total_items=BIGINT,
    order_seconds=BIGINT,
    predicted_seconds=DOUBLE,
)

# The partition column common to all per-store tables.
STORE_KEY_SCHEMA = _build_schema(store_key=BIGINT)


class SchemaError(ValueError):
    """Raised when an input is missing a declared column or has a column of the wrong type."""


def find_schema_mismatches(expected: StructType, actual: StructType) -> list[str]:
    """Return a message for each expected column that is missing or has the wrong type. Extra columns are ignored."""
    actual_types = {field.name: field.dataType for field in actual}
    mismatches = []
    for field in expected:
        if field.name not in actual_types:
            mismatches.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            mismatches.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    return mismatches
