"""Flow that builds feature tables and fits models from order and labor data."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketrail.concurrency import run_concurrently
from ticketrail.flows.base import Flow, built_once, overridable_table
from ticketrail.flows.kitchen import Kitchen
from ticketrail.flows.labor import Labor
from ticketrail.keys import STORE_KEYS
from ticketrail.models import linear
from ticketrail.models.classifiers import fit_classifier, logistic_objective
from ticketrail.models.design import DesignSpec
from ticketrail.models.network import (
    Network,
    TrainingSchedule,
    NetworkConfig,
    fit_network,
)
from ticketrail.models.task import Inputs, PredictionTask
from ticketrail.models.trees.ensembles import Boosting, Ensemble, limit_trees
from ticketrail.models.trees.fitting import fit_trees
from ticketrail.models.trees.models import TreeModels
from ticketrail.plans import features, week
from ticketrail.plans.features import (
    IN_TIME_FILTER,
    LOAD_VARIABLES,
    SLOT_LOAD_VARIABLES,
)
from ticketrail.plans.labor import with_hourly_labor
from ticketrail.plans.orders import build_long_order_flag
from ticketrail.settings import Settings
from ticketrail.sources.buckets import NO_BUCKETS, BucketSpec, bucket_by_bucket
from ticketrail.sources.schemas import STORED_ORDER_FEATURES_SCHEMA
from ticketrail.sources.scratch import materialize
from ticketrail.sources.warehouse import Warehouse

ORDER_BOOSTING = Boosting(depth=6, min_leaf=60)
SLOT_BOOSTING = Boosting(depth=6, min_leaf=50)
ORDER_NETWORK_SHAPE = NetworkConfig(hidden_units=130, alpha=0.9)

_ORDER_INPUTS = {name: name for name in [*LOAD_VARIABLES, "holiday"]} | {
    "time_class": "class_number"
}
_SLOT_INPUTS = {
    name: name
    for name in [*SLOT_LOAD_VARIABLES, "party_size", "holiday", "model_class"]
}

# Prediction tasks for the tree models and neural networks: order time and quoted wait time.
ORDER_TASK = PredictionTask(
    Inputs(_ORDER_INPUTS, labor=True), "order_seconds", "order_id"
)
SLOT_TASK = PredictionTask(Inputs(_SLOT_INPUTS, labor=True), "p90_seconds", "row_id")

# Linear model terms: labor variables, plus load variables interacted with the time class.
ORDER_DESIGN = DesignSpec({}, LOAD_VARIABLES, week.LOAD_VARIANT.classes, labor=())

# Design for slot rows whose labor features are limited to station labor.
SLOT_DESIGN = DesignSpec(
    {},
    [*SLOT_LOAD_VARIABLES, "party_size"],
    week.LOAD_VARIANT.classes,
    indicator=False,
    labor=(),
)

_ORDER_COLUMNS = [
    "order_id",
    "store_key",
    "business_date",
    "order_minute",
    "day_of_week",
    "quarter_hour",
    "clock_hour",
    "holiday",
    "order_seconds",
    "total_items",
    *LOAD_VARIABLES,
]


class Modeling(Flow):
    """Builds the order and slot feature tables for the selected stores, and the models shared across jobs."""

    def __init__(
        self, warehouse: Warehouse, settings: Settings, labor: Labor | None = None
    ) -> None:
        super().__init__(warehouse, settings)
        self.kitchen = Kitchen.open(self.spark, warehouse.root, settings)
        self.kitchen.times_orders = True
        self.labor = labor or Labor.open(self.spark, warehouse.root, settings)

    @built_once
    def orders(self) -> DataFrame:
        """Orders within the caps and modeling periods, with their `period`. Load is computed only for those dates."""
        orders_df = features.filter_to_model_periods(
            self.kitchen.kept_orders.select(*_ORDER_COLUMNS), self.settings.periods
        )
        return materialize(
            orders_df, "kept-orders", compact=True, buckets=self.kitchen.buckets
        )

    @built_once
    def order_times(self) -> DataFrame:
        """Modeling orders for steps that do not need load columns."""
        return features.filter_to_model_periods(
            self.kitchen.kept_order_times, self.settings.periods
        )

    def with_labor(self, df: DataFrame) -> DataFrame:
        """Add all labor variables for each row's hour."""
        return features.with_labor(df, *self.labor.model_tables)

    def with_class(
        self, orders_df: DataFrame, buckets: BucketSpec = NO_BUCKETS
    ) -> DataFrame:
        """Add `time_class` and `class_number` (-1 when the class is null), preserving any bucketing by `buckets`."""
        classified_df = week.with_time_class(
            orders_df, self.kitchen.time_classes, buckets
        )
        return classified_df.withColumn(
            "class_number", F.expr("coalesce(time_class, -1)")
        )

    @built_once
    def orders_with_service_hours(self) -> DataFrame:
        """Modeling orders with labor hours for the service categories only."""
        orders_df, hours_df = run_concurrently(
            self.spark, lambda: self.orders, lambda: self.labor.service_hours
        )
        return with_hourly_labor(orders_df, "clock_hour", hours_df)

    @overridable_table("order_features", STORED_ORDER_FEATURES_SCHEMA)
    def order_features(self) -> DataFrame:
        """Modeling orders with both target columns and all labor variables."""
        orders_df, _ = run_concurrently(
            self.spark, lambda: self.orders, lambda: self.labor.model_tables
        )
        return (
            self.with_labor(orders_df)
            .withColumn("long_order", build_long_order_flag())
            .select(*STORED_ORDER_FEATURES_SCHEMA.names)
        )

    @built_once
    def orders_with_class(self) -> DataFrame:
        """Modeling orders with their time class."""
        orders_df, _ = run_concurrently(
            self.spark, lambda: self.orders, lambda: self.kitchen.time_classes
        )
        return self.with_class(orders_df)

    @built_once
    def modeled_stores(self) -> DataFrame:
        """Stores with orders in the in-time period."""
        orders_df = (
            self.order_features if self.settings.inputs.order_features else self.orders
        )
        return features.stores_with_history(orders_df)

    @built_once
    def order_rows(self) -> DataFrame:
        """Orders from the modeled stores, with all model features."""
        orders_df, stores_df, _ = run_concurrently(
            self.spark,
            lambda: self.order_features,
            lambda: self.modeled_stores,
            lambda: self.kitchen.time_classes,
        )
        filtered_df = self.with_class(orders_df, self.kitchen.buckets).join(
            stores_df, STORE_KEYS, "left_semi"
        )
        with bucket_by_bucket(self.spark):
            return materialize(filtered_df, "order-rows", compact=True)

    @built_once
    def split_rows(self) -> DataFrame:
        """Order rows with a train/test `split` column."""
        return features.with_train_test_split(self.order_rows, self.settings.seed)

    @built_once
    def folded_rows(self) -> DataFrame:
        """In-time order rows with their chronological cross-validation `fold`."""
        return features.with_chronological_folds(
            self.order_rows, "order_minute", "order_id"
        ).filter("fold IS NOT NULL")

    @built_once
    def later_rows(self) -> DataFrame:
        """Orders within the caps after the in-time period, with all model features. No end date is applied."""
        orders_df, *_ = run_concurrently(
            self.spark,
            lambda: self.kitchen.kept_orders,
            lambda: self.kitchen.time_classes,
            lambda: self.labor.model_tables,
        )
        out_of_time_df = orders_df.select(*_ORDER_COLUMNS).filter(
            F.col("business_date") > self.settings.periods.last_in_time
        )
        with bucket_by_bucket(self.spark):
            return materialize(
                self.with_labor(self.with_class(out_of_time_df)),
                "later-rows",
                compact=True,
            )

    @built_once
    def order_design(self) -> DesignSpec:
        """Linear model design whose coefficient tables list every labor variable in the chain."""
        return replace(ORDER_DESIGN, labor=self.labor.variables)

    @built_once
    def train_factors(self) -> DataFrame:
        """QR factors of each store's training orders, for fitting linear models."""
        train_df = self.split_rows.filter("split = 'train'")
        return linear.compute_qr_factors(
            train_df, ORDER_DESIGN, "order_seconds", "order_id"
        )

    @built_once
    def fold_factors(self) -> DataFrame:
        """QR factors per store and fold, for fitting linear models."""
        return linear.compute_qr_factors(
            self.folded_rows, ORDER_DESIGN, "order_seconds", "order_id", by=["fold"]
        )

    @built_once
    def linear_models(self) -> DataFrame:
        """Per-store least squares models of order time."""
        return materialize(
            linear.fit_least_squares(self.train_factors, ORDER_DESIGN), "linear-models"
        )

    @built_once
    def eliminated_models(self) -> DataFrame:
        """Per-store models selected by backward elimination on chronological folds, refitted on the training orders."""
        factor_dfs = run_concurrently(
            self.spark, lambda: self.fold_factors, lambda: self.train_factors
        )
        models_df = linear.fit_backward_elimination(*factor_dfs).filter(
            f"n_rows >= {features.MIN_VALIDATION_ORDERS}"
        )
        return materialize(models_df, "eliminated-models")

    def long_order_models(self, threshold_minutes: int) -> DataFrame:
        """Fit per-store logistic regressions on the training split to predict orders exceeding `threshold_minutes`."""
        train_df = self.split_rows.filter("split = 'train'").withColumn(
            "long_order", build_long_order_flag(threshold_minutes)
        )
        return fit_classifier(
            train_df, ORDER_DESIGN, "long_order", "order_id", logistic_objective()
        )

    def order_network(self, schedule: TrainingSchedule) -> Network:
        """Fit a chain-wide neural network that predicts order time."""
        return fit_network(
            self.order_rows.filter(IN_TIME_FILTER),
            ORDER_TASK,
            ORDER_NETWORK_SHAPE,
            self.settings.seed,
            schedule,
        )

    def fit(
        self,
        df: DataFrame,
        task: PredictionTask,
        ensemble: Ensemble,
        keys: Sequence[str] = STORE_KEYS,
    ) -> TreeModels:
        """Fit one ensemble per group of `keys` (per store by default), using the configured seed and tree limit."""
        return fit_trees(
            df,
            task,
            limit_trees(ensemble, self.settings.max_trees),
            self.settings.seed,
            keys,
        )

    def load_model(self, path: str, task: PredictionTask) -> TreeModels:
        """Load the saved models for the selected stores and validate them against the task's inputs."""
        return TreeModels.load(self.spark, path, self.settings.stores).bound_to(
            task.inputs
        )

    @built_once
    def order_model(self) -> TreeModels:
        """Per-store gradient boosting models of order time."""
        if self.settings.inputs.order_time_model:
            return self.load_model(self.settings.inputs.order_time_model, ORDER_TASK)
        return self.fit(
            self.order_rows.filter(IN_TIME_FILTER), ORDER_TASK, ORDER_BOOSTING
        )

    @built_once
    def scored_orders(self) -> DataFrame:
        """Order rows with `predicted_seconds` from the gradient boosting model."""
        return self.order_model.predict(self.order_rows)

    @built_once
    def slot_percentiles(self) -> DataFrame:
        """The 90th-percentile order time per slot and party size, with the slot's load."""
        return features.slot_percentiles(
            self.order_times, self.kitchen.slot_tables[0], self.kitchen.time_classes
        )

    @built_once
    def slot_inputs(self) -> DataFrame:
        """Slot percentiles with all labor variables."""
        slots_df, _ = run_concurrently(
            self.spark, lambda: self.slot_percentiles, lambda: self.labor.model_tables
        )
        buckets = self.kitchen.buckets
        return materialize(
            self.with_labor(buckets.deal(slots_df)),
            "slot-inputs",
            compact=True,
            buckets=buckets,
        )

    @built_once
    def slot_rows(self) -> DataFrame:
        """Slot inputs for stores with in-time slots, keeping only the labor features allowed for quoted waits."""
        filtered_df = self.slot_inputs.join(
            features.stores_with_history(self.slot_inputs), STORE_KEYS, "left_semi"
        )
        return features.with_quoting_labor_only(filtered_df)

    @built_once
    def slot_model(self) -> TreeModels:
        """Per-store gradient boosting models of the 90th-percentile order time."""
        if self.settings.inputs.quoted_wait_model:
            return self.load_model(self.settings.inputs.quoted_wait_model, SLOT_TASK)
        return self.fit(self.slot_rows.filter(IN_TIME_FILTER), SLOT_TASK, SLOT_BOOSTING)
