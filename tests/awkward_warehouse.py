"""A small synthetic test warehouse containing the edge cases that the table schemas allow.

It covers ties at every boundary, out-of-order and extremely late timestamps, a daylight saving transition, one heavily
skewed check, names that differ only in case, and nulls wherever they can occur.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ticketrail.functions.dates import DAY_NAMES
from ticketrail.sources.schemas import WAREHOUSE_SCHEMAS

NAN = float("nan")
STORES = (1, 2, 3)

# Date keys are surrogate keys and do not follow date order.
CALENDAR = {
    70: (date(2019, 3, 9), "03/09/2019"),
    15: (date(2019, 6, 14), "06/14/2019"),
    42: (date(2019, 6, 16), "Fathers Day - 2019"),
    8: (date(2019, 6, 7), "6/7/2019"),
    99: (date(2019, 6, 21), None),
    23: (date(2018, 12, 24), "Christmas Eve - 2018"),
    61: (date(2019, 5, 5), "Fiesta"),
}
STATIONS = (
    "FRY",
    "FRY",
    "Fry",
    "BROILER",
    "PIZZA / SALAD",
    "APPS / FRY",
    "CRÊPE'S",
    " / ",
    "",
    "KMEXPO",
    None,
)
CHANNELS = (
    "Dining Room",
    "Dining Room",
    "Dining Room",
    "Bar",
    "Delivery",
    "Digital",
    "Café",
    "delivery ",
    "",
    None,
)
LOCATIONS = (
    "broil/FRY",
    "salad 2",
    "fry salad",
    "app",
    "Crêpe's\t",
    "crepe's",
    'Say "fry",\r\nthen go',
    "",
    None,
)
CATEGORIES = (
    "Cook",
    "Cook",
    "Cook",
    "cook",
    "Prep",
    "Server",
    "Bar",
    "Chef's `table`.",
    None,
)
HOUR_LABELS = (
    "12 AM",
    "1 AM",
    "02 AM",
    "12 PM",
    "6 PM",
    "06 PM",
    " 6PM",
    "6 pm",
    "13 PM",
    "0 AM",
    "1\n",
    "",
    None,
)
TIME_KEYS = (0, 1, 9, 10, 17, 18, 20, 21, 49, 49, 50, 73, 73, 73, 74, 74, 75, 96, 97)


def write_table(
    folder: Path, table_name: str, rows: list[tuple], file_stem: str | None = None
) -> None:
    """Write rows to a single Parquet file. Values must follow the column order of the table's schema."""
    schema = to_arrow_schema(WAREHOUSE_SCHEMAS[table_name])
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    folder.mkdir(exist_ok=True)
    pq.write_table(table, folder / f"{file_stem or table_name}.parquet")


def write_edge_case_warehouse(folder: Path, seed: int = 1) -> str:
    """Write all twelve tables and return the warehouse path."""
    choice = random.Random(seed).choice
    lines, checks = _generate_kitchen_rows(random.Random(seed))
    tables = {
        "kitchen_lines": lines,
        "guest_checks": checks,
        "employee_meals": [
            (*check[1:4], choice([7, None])) for check in checks[5::17] * 2
        ],
        "calendar_days": [(key, *day) for key, day in CALENDAR.items()],
        "menu_products": [
            (1, "Stew", "MAINS", "POTS"),
            (2, "Dip", "Appetizers", None),
            (3, "Pie", None, "POTS"),
        ],
        "stores": [(1, 900.0, 80), (2, None, 0), (4, NAN, None), (5, 700.0, 55)],
        "operating_hours": [(1, day, 0.0, 28.5) for day in DAY_NAMES]
        + [
            (2, "Friday", 12.0, 24.0),
            (2, "Sunday", 11.0, NAN),
            (2, "Saturday", NAN, 30.0),
            (2, "MONDAY", 0.0, 30.0),
        ],
        **_generate_labor_tables(random.Random(seed)),
        **_generate_demand_tables(random.Random(seed)),
    }
    for table_name, rows in tables.items():
        write_table(folder, table_name, rows)
    return str(folder)


def _start_of_day(date_key: int) -> datetime:
    return datetime.combine(
        CALENDAR.get(date_key, CALENDAR[15])[0], datetime.min.time()
    )


def _add_seconds(timestamp: datetime, seconds: float | None) -> datetime | None:
    return None if seconds is None else timestamp + timedelta(seconds=seconds)


def _generate_kitchen_rows(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    choice, line_values, check_values = rng.choice, [], []
    for i in range(900):
        check_key = (
            (1, 15, 0)
            if i == 0
            else (choice([1, 1, 1, 2, 2, 3]), choice([15, 15, -1, *CALENDAR]), i % 400)
        )
        for _ in range(choice([0, 1, 1, 1, 1, 2]) if i else 1):
            guests = choice([2, 2, 2, 2, 4, 0, -1, 30, None])
            minutes = choice([29, 30, 45, 62, 77, 91, 300, 301, None])
            check_values.append(
                (
                    *check_key,
                    choice(CHANNELS),
                    guests,
                    minutes,
                    choice([0, 4, 5, 12, 17, 18, None]),
                    0,
                    None,
                    None,
                )
            )
        for _ in range(choice([1, 1, 2]) if i else 150):
            time_key = choice(TIME_KEYS)
            slot_start = _add_seconds(
                _start_of_day(check_key[1]),
                (time_key - 1) * 900 + (86_400 if time_key <= 20 else 0),
            )
            ordered_at = _add_seconds(
                slot_start, choice([0, 29.999999, 30, 30.000001, 90, 120, 300, 899.5])
            )
            for _ in range(choice([1, 3, 6])):
                ticket_seconds = choice(
                    [
                        -5.5,
                        0,
                        90,
                        91,
                        120,
                        300,
                        900,
                        2500,
                        4e8,
                        None,
                        *rng.sample(range(200, 700), 20),
                    ]
                )
                offsets = [
                    choice([0, 0, 0, 0, 0, 1, None]),
                    choice([0, 0, 0, 0.9, None]),
                    choice([0, 0, 120, None]),
                    ticket_seconds,
                ]
                item_fields = (
                    choice([1, 1, 1, 1, 2, 3, 4]),
                    choice(STATIONS),
                    choice(["ENTREES", "ENTREES", "Entrees", None]),
                )
                standard_seconds = choice([400, 400, 400, 400, 1000, 0, -60, None])
                timestamps = [_add_seconds(ordered_at, seconds) for seconds in offsets]
                line_values.append(
                    (
                        *check_key[:2],
                        time_key,
                        check_key[2],
                        *item_fields,
                        choice([5, None]),
                        standard_seconds,
                        *timestamps,
                    )
                )

    line_values += rng.sample(line_values, 200)
    line_ids = rng.sample(range(-10_000, 10_000), len(line_values))
    lines = [
        (key, *values, date(2019, 7, choice([1, 2, 3, 4])))
        for key, values in zip(line_ids, line_values)
    ]
    return lines + lines[:50] + [lines[60]] * 500, [
        (key, *values) for key, values in enumerate(check_values)
    ]


def _generate_labor_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def sample_store_day() -> tuple[int, int]:
        return choice([*STORES, 1, -1]), choice([15, -1, *CALENDAR])

    shifts = []
    for shift_id in range(500):
        store, date_key = sample_store_day()
        offsets = rng.choices([36_000, 64_800, 65_100, 99_000, None], k=4)
        scheduled_and_actual_times = [
            _add_seconds(_start_of_day(date_key), seconds) for seconds in offsets
        ]
        job_fields = (
            choice(["Line", "Line", None]),
            choice(CATEGORIES),
            choice(LOCATIONS),
        )
        shifts.append(
            (
                shift_id,
                store,
                date_key,
                choice(range(4)),
                None,
                "Late",
                *job_fields,
                *scheduled_and_actual_times,
            )
        )
    employee_rows = [
        (
            *sample_store_day(),
            choice([0, 2, 12, 18]),
            choice(range(5)),
            choice(["Line", None]),
            choice(CATEGORIES),
            minutes,
        )
        for minutes in rng.choices([60, 45, 15, 3, -30, None], k=2500)
    ]
    category_rows = [
        (
            *sample_store_day(),
            choice(CATEGORIES),
            choice(HOUR_LABELS),
            hours and Decimal(hours),
        )
        for hours in rng.choices(
            ["7.00", "3.30", "0.25", "0.35", "-1.00", None], k=1500
        )
    ]
    return {
        "labor_shifts": shifts,
        "employee_labor": employee_rows,
        "category_labor": category_rows,
    }


def _generate_demand_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    days = [
        date(2016, 12, 31),
        date(2017, 1, 1),
        date(2018, 1, 1),
        date(2019, 3, 10),
        date(2019, 7, 1),
    ]
    daily_orders = [
        (
            choice(range(40)),
            choice(days),
            channel,
            choice(["North", "north", None]),
            choice([0, 0, 3, None]),
            *amounts,
        )
        for channel in rng.choices([*CHANNELS, "To Go Sales", "Banquet"], k=300)
        for amounts in [
            (
                choice([0, 5, -5, 120, None]),
                choice([Decimal("10.01"), Decimal("-10.01"), None]),
            )
        ]
    ]
    demand_slots = [
        (
            store,
            day,
            f"{hour}:00:00",
            hour,
            float(hour),
            *rng.choices([0.0, 1.5, 1.5, 8.25, NAN, None], k=3),
        )
        for store in range(1, 7)
        for day in (*DAY_NAMES, "FRIDAY")
        for hour in rng.choices([10, 11, 12, 13, 18, 19, 20], k=8)
    ]
    return {"daily_channel_orders": daily_orders, "store_demand_slots": demand_slots}
