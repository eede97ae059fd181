"""Job that saves per-store models to a model library and uses them to score out-of-time orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.concurrency import run_concurrently
from ticketrail.flows.modeling import ORDER_DESIGN, ORDER_TASK, Modeling
from ticketrail.jobs.long_orders import FLAG_THRESHOLD
from ticketrail.keys import STORE_DAY_KEYS, STORE_KEYS
from ticketrail.models.library import ModelLibrary
from ticketrail.models.network import TrainingSchedule
from ticketrail.plans.orders import LONG_ORDER_MINUTES, build_long_order_flag
from ticketrail.settings import DEFAULT_SETTINGS, Settings
from ticketrail.sources.outputs import Outputs


def model_library_job(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    threshold: float = FLAG_THRESHOLD,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> DataFrame:
    """Save each store's linear, long-order and neural network models, then reload them to score out-of-time orders.

    Existing models for stores outside `settings.stores` are preserved. If `settings.inputs.model_library` is set,
    nothing is fitted or saved and the orders are scored from that library, even if stations have since been added or
    removed. Writes the scored orders and a report of their labor features that the store's models were not trained on.
    """
    outputs = Outputs(spark, output_dir, data_dir, stores=settings.stores)
    flow = Modeling.open(spark, data_dir, settings)
    library_path, orders_df = run_concurrently(
        spark,
        lambda: settings.inputs.model_library or _fit_and_save(flow, outputs, schedule),
        lambda: flow.later_rows,
    )
    library = ModelLibrary.load(
        spark, library_path, ORDER_DESIGN, ORDER_TASK, settings.stores
    )
    outputs.write_csv(
        "unknown_model_inputs",
        library.unknown_inputs(orders_df),
        [*STORE_KEYS, "input"],
    )
    scored_df = library.score(orders_df).select(
        "order_id",
        *STORE_DAY_KEYS,
        "order_seconds",
        build_long_order_flag().alias("long_order"),
        "linear_seconds",
        "network_seconds",
        "long_probability",
        (F.col("long_probability") >= threshold).cast("int").alias("flagged"),
    )
    return outputs.publish("library_scored_orders", scored_df)


def _fit_and_save(flow: Modeling, outputs: Outputs, schedule: TrainingSchedule) -> str:
    fitted_models = run_concurrently(
        flow.spark,
        lambda: flow.linear_models,
        lambda: flow.long_order_models(LONG_ORDER_MINUTES),
        lambda: flow.order_network(schedule),
    )
    outputs.write_by_store(
        "model_library",
        ModelLibrary.of(
            flow.order_rows, ORDER_DESIGN, ORDER_TASK, *fitted_models
        ).models,
    )
    return (outputs.folder / "model_library").path
