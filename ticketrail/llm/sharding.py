"""Weighted rendezvous hashing, which minimizes data movement when the shard count or weights change.

Each (key, shard) pair gets an exponentially distributed score with the shard's weight as its rate, and the key is
assigned to the shard with the lowest score. Scores depend only on the key and the shard, so adding a shard or raising
its weight only moves records into it, and removing a shard only moves its own records. No UDFs are used.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.llm.support.ordering import with_row_number

ShardWeights = Mapping[int, float]


def uniform_shard_weights(num_shards: int) -> ShardWeights:
    """Return equal weights for shards 0 to `num_shards - 1`."""
    return dict.fromkeys(range(num_shards), 1.0)


def rendezvous_shard(key: Column | str, weights: ShardWeights, seed: int = 0) -> Column:
    """Return the shard ID for a key. Keys are distributed across shards in proportion to their weights.

    Keys are hashed as strings, so widening the column type does not change assignments. All null keys map to one shard.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "Give at least one shard, and a positive, finite weight for each."
        )
    key_str = (F.col(key) if isinstance(key, str) else key).cast("string")

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), key_str, shard), 12) + 0.5
        ) / 2.0**52
        return F.struct((-F.log(uniform) / weight).alias("wait"), shard.alias("shard"))

    shard_ids = F.lit(list(weights))
    shard_weights = F.lit([float(weight) for weight in weights.values()])
    return F.array_min(F.zip_with(shard_ids, shard_weights, score_shard))["shard"]


def assign_shards(
    df: DataFrame, weights: ShardWeights, key_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add `shard` and `slot` columns, where `slot` is the zero-based row number within the shard, ordered by key.

    All rows are preserved. Rows with equal keys get the same shard and consecutive slots, and null keys sort first.
    Existing `shard` or `slot` columns are overwritten, and all others pass through. Empty input produces empty output.
    """
    keyed = df.select(F.struct("*").alias("row"), F.col(key_col).alias("key"))
    numbered = with_row_number(
        keyed.withColumn("shard", rendezvous_shard("key", weights, seed)),
        "shard",
        ["key"],
        "slot",
    )
    output_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return numbered.select(output_row.alias("row")).select("row.*")


def plan_resharding(
    df: DataFrame,
    old_weights: ShardWeights,
    new_weights: ShardWeights,
    key_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the rows that change shard under the new weights, with `from_shard` and `to_shard`. Requires no shuffle.

    Rows with equal keys, including null keys, move together. Empty input produces empty output.
    """
    shard_cols = {
        "from_shard": rendezvous_shard(key_col, old_weights, seed),
        "to_shard": rendezvous_shard(key_col, new_weights, seed),
    }
    return df.withColumns(shard_cols).filter(F.col("from_shard") != F.col("to_shard"))
