"""Orders keep their bucketing when a large chain's time class lookup is too big to broadcast."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.support import Configure, to_sorted_tuples
from ticketrail.keys import STORE_DAY_KEYS, TIME_OF_WEEK_KEYS
from ticketrail.plans.week import with_time_class
from ticketrail.sources.buckets import BucketSpec, bucket_by_bucket
from ticketrail.sources.scratch import materialize


def test_time_class_join_preserves_order_bucketing(
    spark: SparkSession, configure: Configure
) -> None:
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    store_day_exprs = (
        "id % 3 AS store_key",
        "date_add(DATE '2019-06-03', int(id % 14)) AS business_date",
    )
    df = spark.range(400).selectExpr(
        "id", *store_day_exprs, "id % 7 AS day_of_week", "id % 5 / 4 AS quarter_hour"
    )
    classes_df = df.filter("id < 80").selectExpr(
        *TIME_OF_WEEK_KEYS, "id % 6 AS time_class"
    )
    bucket_spec = BucketSpec(STORE_DAY_KEYS, 5)
    orders_df = materialize(df, "orders", buckets=bucket_spec)
    with bucket_by_bucket(spark):
        joined_df = with_time_class(orders_df, classes_df, bucket_spec)
        actual = to_sorted_tuples(
            joined_df.select(
                "id",
                "time_class",
                F.spark_partition_id() == F.pmod(F.hash(*STORE_DAY_KEYS), F.lit(5)),
            )
        )
    assert actual == [
        (order_id, order_id % 105 % 6 if order_id % 105 < 80 else None, True)
        for order_id in range(400)
    ]
