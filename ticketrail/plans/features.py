"""Feature tables for model training: orders or slots with their load and labor features."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketrail.functions.clock import SECONDS_PER_QUARTER_HOUR, floor_to_tick
from ticketrail.keys import STORE_DAY_KEYS, LABOR_HOUR_KEYS, STORE_KEYS
from ticketrail.operators.grouping import (
    aggregate_by_key,
    unpivot_measures,
    union_by_name,
)
from ticketrail.operators.quantiles import describe_by_key
from ticketrail.operators.selection import assign_consecutive_folds, flag_exact_sample
from ticketrail.plans.labor import (
    LABOR_HUNDREDTHS_SQL,
    SERVICE_CATEGORIES,
    STAFFING_MIX_COLUMNS,
    build_hours_sum_sql,
    with_hourly_labor,
)
from ticketrail.plans.load import LOAD_COUNTS
from ticketrail.plans.week import with_time_class
from ticketrail.sources.scope import Dates
from ticketrail.sources.scratch import materialize

LOAD_VARIABLES = [*LOAD_COUNTS, "party_size"]
SLOT_LOAD_VARIABLES = [f"slot_{name}" for name in LOAD_COUNTS]

CATEGORY_PREFIX = "category:"
STATION_PREFIX = "station:"

# Labor categories allowed as features in the quoted-wait models.
QUOTING_CATEGORIES = (
    "Prep",
    "Dishwasher",
    "Busser",
    "Cook",
    "Front Desk",
    "Server",
    "IT Serv",
    "KM Support",
    "OST",
    "To Go",
    "Runner",
    "Steward",
    "IT Cook",
    "IT FD",
    "IT Dish",
    "IT Bus",
    "Expo",
    "IT Prep",
    "IT Steward",
    "IT SAT",
    "Management",
)

TRAIN_PERCENT = 80
NUM_FOLDS = 5
IN_TIME_FILTER = "period = 'in_time'"

# Validation requires at least two orders per fold.
MIN_VALIDATION_ORDERS = 2 * NUM_FOLDS

# Models are evaluated separately when the kitchen has more than this many open on-site items.
HEAVY_LOAD_ITEMS = 65

# Encodes the time of week as a sortable number: the weekday in the thousands place, then the quarter hour.
TIME_OF_WEEK_CODE_SQL = "1000 * day_of_week + 4 * quarter_hour"


@dataclass(frozen=True)
class ModelPeriods:
    """Modeling date ranges: in-time from `first` to `last_in_time`, then holdout up to `last_holdout`, if set."""

    first: date = date(2018, 6, 26)
    last_in_time: date = date(2019, 6, 18)
    last_holdout: date | None = date(2019, 6, 25)


def union_labor_entries(
    category_labor: DataFrame, station_labor: DataFrame
) -> DataFrame:
    """Union category labor (`hundredths` of an hour) and station labor (`minutes`), labeled by `variable`."""
    category_entries = category_labor.filter("labor_category IS NOT NULL").selectExpr(
        *LABOR_HOUR_KEYS,
        f"concat('{CATEGORY_PREFIX}', labor_category) AS variable",
        LABOR_HUNDREDTHS_SQL,
    )
    station_entries = station_labor.selectExpr(
        *LABOR_HOUR_KEYS,
        f"concat('{STATION_PREFIX}', station_name) AS variable",
        "minutes",
    )
    return union_by_name([category_entries, station_entries])


def store_variables(labor_entries: DataFrame) -> DataFrame:
    """Return one row per store with its sorted labor variable names in `variables`."""
    distinct_variables = labor_entries.select(*STORE_KEYS, "variable").distinct()
    return aggregate_by_key(
        distinct_variables, STORE_KEYS, variables="sort_array(collect_list(variable))"
    )


def aggregate_hourly_labor(labor_entries: DataFrame) -> DataFrame:
    """Aggregate labor per store and hour: the staffing mix, totals and a `recorded` map of hours by variable."""

    def build_category_hours_sql(*categories: str) -> str:
        return build_hours_sum_sql(
            f"variable IN ({', '.join(repr(CATEGORY_PREFIX + name) for name in categories)})"
        )

    return aggregate_by_key(
        aggregate_by_key(
            labor_entries,
            [*LABOR_HOUR_KEYS, "variable"],
            hundredths="sum(hundredths)",
            minutes="sum(minutes)",
        ),
        LABOR_HOUR_KEYS,
        **{
            column: build_category_hours_sql(SERVICE_CATEGORIES[column])
            for column in STAFFING_MIX_COLUMNS
        },
        all_category_hours=build_hours_sum_sql("true"),
        listed_category_hours=build_category_hours_sql(*QUOTING_CATEGORIES),
        all_station_hours="sum(minutes) / 60",
        recorded="map_from_entries(collect_list(struct(variable, coalesce(hundredths / 100, minutes / 60))))",
    )


def with_labor(
    df: DataFrame, hourly_labor: DataFrame, variables_by_store: DataFrame
) -> DataFrame:
    """Add the labor for each row's hour, including a `labor` map of all the store's variables, sorted by name.

    Using per-store variables keeps rows independent of other stores, and row width does not grow with the chain.
    Variables absent from the map are implicitly 0.
    """
    ordered_hours = F.expr("transform(variables, name -> coalesce(recorded[name], 0D))")
    aligned_labor = (
        hourly_labor.join(variables_by_store, STORE_KEYS)
        .withColumn("recorded", ordered_hours)
        .drop("variables")
    )
    joined = with_hourly_labor(df, "clock_hour", aligned_labor).join(
        variables_by_store, STORE_KEYS, "left"
    )
    hours_sql = "coalesce(recorded, array_repeat(0D, size(variables)))"
    labor_map = F.expr(f"coalesce(map_from_arrays(variables, {hours_sql}), map())")
    return joined.withColumn("labor", labor_map).drop("variables", "recorded")


def with_station_labor_only(df: DataFrame) -> DataFrame:
    """Filter the `labor` map to station variables."""
    return df.withColumn(
        "labor", F.map_filter("labor", lambda name, _: name.startswith(STATION_PREFIX))
    )


def with_quoting_labor_only(df: DataFrame) -> DataFrame:
    """Filter the `labor` map to station variables and the category variables in `QUOTING_CATEGORIES`."""
    quoting_variables = [CATEGORY_PREFIX + name for name in QUOTING_CATEGORIES]
    labor_map = F.map_filter(
        "labor",
        lambda name, _: name.startswith(STATION_PREFIX) | name.isin(quoting_variables),
    )
    return df.withColumn("labor", labor_map)


def compute_labor_statistics(
    df: DataFrame, keys: Sequence[str], **statistics: str
) -> DataFrame:
    """Compute maps of each labor variable's `median`, `mean` or `sd` per key. `keys` must include the store.

    All rows in an hour share the same labor, so they are pre-aggregated into counts before the map is exploded.
    """
    mix_counts = aggregate_by_key(
        df.withColumn("mix", F.map_entries("labor")), [*keys, "mix"], n_rows="count(*)"
    )
    exploded = mix_counts.select(
        *keys, "n_rows", F.inline("mix").alias("variable", "hours")
    )
    variable_stats = describe_by_key(
        exploded, [*keys, "variable"], "hours", {"median": 0.5}, weight="n_rows"
    )
    map_template = "map_from_entries(sort_array(collect_list(struct(variable, {}))))"
    return aggregate_by_key(
        variable_stats,
        keys,
        **{
            name: map_template.format(statistic)
            for name, statistic in statistics.items()
        },
    )


def compute_mean_labor(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a `labor` map of each variable's mean per key. `keys` must include the store.

    A store's rows share the same variables in the same order, so hours are summed element-wise, in a deterministic
    order. Each key collects at most one labor mix per hour it covers, regardless of its row count.
    """
    mix_counts = aggregate_by_key(
        df.withColumn("hours", F.map_values("labor")),
        [*keys, "hours"],
        n_rows="count(*)",
    )
    mixes_by_key = aggregate_by_key(
        mix_counts,
        keys,
        mixes="sort_array(collect_list(struct(hours, n_rows)))",
        size="sum(n_rows)",
    )
    variables_by_store = (
        df.selectExpr(*STORE_KEYS, "map_keys(labor) AS variables")
        .distinct()
        .filter("size(variables) > 0")
    )
    merge_sql = "(sums, mix) -> zip_with(sums, mix.hours, (total, hours) -> total + hours * mix.n_rows)"
    means_sql = f"transform(aggregate(mixes, array_repeat(0D, size(variables)), {merge_sql}), total -> total / size)"
    return mixes_by_key.join(variables_by_store, STORE_KEYS).selectExpr(
        *keys, f"map_from_arrays(variables, {means_sql}) AS labor"
    )


def filter_to_model_periods(orders: DataFrame, periods: ModelPeriods) -> DataFrame:
    """Filter orders to the modeling periods and add `period`: in_time or holdout."""
    period_sql = f"if(business_date <= DATE '{periods.last_in_time}', 'in_time', 'holdout') AS period"
    return orders.filter(
        Dates(periods.first, periods.last_holdout).condition()
    ).selectExpr("*", period_sql)


def stores_with_history(df: DataFrame, min_rows: int = 1) -> DataFrame:
    """Return a materialized table of the stores with at least `min_rows` in-time rows."""
    counts = aggregate_by_key(df.filter(IN_TIME_FILTER), STORE_KEYS, n_rows="count(*)")
    return materialize(
        counts.filter(f"n_rows >= {min_rows}").select(*STORE_KEYS),
        "stores-with-history",
    )


def with_train_test_split(
    orders: DataFrame, seed: int, id_col: str = "order_id"
) -> DataFrame:
    """Add `split`, a reproducible random 80/20 train/test split of each store's in-time orders."""
    train_size_sql = f"({TRAIN_PERCENT} * size + 50) div 100"
    flagged = flag_exact_sample(
        orders, STORE_KEYS, id_col, train_size_sql, seed, among=IN_TIME_FILTER
    )
    split_sql = f"CASE WHEN drawn THEN 'train' WHEN {IN_TIME_FILTER} THEN 'test' ELSE period END AS split"
    return flagged.selectExpr(*orders.columns, split_sql)


def with_chronological_folds(df: DataFrame, time_col: str, id_col: str) -> DataFrame:
    """Add `fold`, splitting each store's in-time rows into five chronological folds. Holdout rows get null."""
    bucket = floor_to_tick(time_col, SECONDS_PER_QUARTER_HOUR)
    return assign_consecutive_folds(
        df,
        STORE_KEYS,
        F.struct(time_col, id_col),
        bucket,
        NUM_FOLDS,
        among=IN_TIME_FILTER,
    )


def with_random_folds(df: DataFrame, id_col: str, seed: int) -> DataFrame:
    """Add `fold`, randomly splitting each store's training rows into five equal folds. Other rows get null."""
    row_hash = F.xxhash64(F.lit("fold"), F.lit(seed), id_col)
    sort_key = F.struct(row_hash.alias("ticket"), id_col)
    return assign_consecutive_folds(
        df,
        STORE_KEYS,
        sort_key,
        F.shiftright(row_hash, 56),
        NUM_FOLDS,
        among="split = 'train'",
    )


def build_interaction_terms(orders: DataFrame) -> DataFrame:
    """Return one row per order and time-class interaction term: each load variable, its square and an indicator."""
    terms = {name: name for name in LOAD_VARIABLES}
    terms |= {
        f"{name}_sq": f"CAST({name} AS BIGINT) * {name}" for name in LOAD_VARIABLES
    }
    return unpivot_measures(
        orders, "base_term", "value", {**terms, "indicator": "1"}, "BIGINT"
    ).selectExpr(
        "order_id",
        "base_term",
        *STORE_KEYS,
        "value",
        "time_class",
        "concat('class', time_class, ':', base_term) AS term",
    )


def slot_percentiles(
    orders: DataFrame,
    slot_load: DataFrame,
    time_classes: DataFrame,
    quantile: float = 0.9,
) -> DataFrame:
    """Compute an order-time quantile per slot and party size, joined to the slot's load.

    Slots without a time class are dropped. `model_class` is 0 on holidays and `time_class + 1` otherwise.
    `row_id` identifies each row.
    """
    slot_keys = [*STORE_DAY_KEYS, "quarter_hour"]
    group_keys = [*slot_keys, "clock_hour", "party_size", "period"]
    duration_stats = describe_by_key(
        orders, group_keys, "order_seconds", {"p90_seconds": quantile}
    )
    count_exprs = [f"{name} AS slot_{name}" for name in LOAD_COUNTS]
    load_features = slot_load.selectExpr(
        *slot_keys, "slot_start", "day_of_week", "holiday", *count_exprs
    )
    return (
        with_time_class(
            duration_stats.selectExpr(
                *group_keys, "n_rows AS n_orders", "p90_seconds"
            ).join(load_features, slot_keys),
            time_classes,
        )
        .filter("time_class IS NOT NULL")
        .withColumns(
            {
                "model_class": F.expr("if(holiday = 1, 0, time_class + 1)"),
                "row_id": F.xxhash64(*slot_keys, "party_size"),
            }
        )
    )
