"""Audit how many documents each filter of a cleaning pipeline removes, under every possible filter order.

The corpus is read once and aggregated into *mask cells*: document counts per group (`part`) and bitmask of failed
filters. All metrics are derived from this small aggregate by one recursive query that extends each order prefix with
every filter not yet applied.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.operators.grouping import aggregate_by_key
from ticketrail.sources.scratch import materialize

# The number of orders grows factorially: eight filters already have 40,320 permutations.
MAX_FILTERS = 8

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOL_PATTERN = "[#$%&*|]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maps each standard filter's letter to the `flag_documents` column that is true when a document fails it.
STANDARD_FILTERS = {
    "A": "is_short",
    "B": "is_repetitive",
    "C": "is_shouting",
    "D": "has_symbols",
    "E": "is_copy",
}

# Bit n of `mask` and `applied` corresponds to the nth filter letter. LIMIT ALL disables Spark's recursion row limit.
_FILTER_ORDERS_SQL = """
WITH RECURSIVE prefixes AS (
    SELECT part, '' AS prefix, 0 AS applied,
           0L AS kept, 0L AS removed, 0L AS redundant, 0L AS unique_fails, 0L AS good_lost, 0L AS toxic_lost
    FROM {cells}
    UNION ALL
    SELECT part, prefix || letter, applied | bit,
           aggregate(cells, 0L, (n, cell) -> n + if((cell.mask & (applied | bit)) = 0, cell.documents, 0)),
           aggregate(cells, 0L, (n, cell) -> n + if((cell.mask & (applied | bit)) = bit, cell.documents, 0)),
           aggregate(cells, 0L, (n, cell) -> n + if((cell.mask & bit) > 0 AND (cell.mask & applied) > 0,
                                                    cell.documents, 0)),
           aggregate(cells, 0L, (n, cell) -> n + if(cell.mask = bit, cell.documents, 0)),
           aggregate(cells, 0L, (n, cell) -> n + if((cell.mask & (applied | bit)) = bit, cell.good, 0)),
           aggregate(cells, 0L, (n, cell) -> n + if((cell.mask & (applied | bit)) = bit, cell.toxic, 0))
    FROM (
        SELECT part, prefix, applied, letter, shiftleft(1, place) AS bit
        FROM prefixes LATERAL VIEW posexplode(split({letters}, '')) AS place, letter
    ) JOIN {cells} USING (part)
    WHERE (applied & bit) = 0
)
SELECT * FROM prefixes LIMIT ALL
"""
_COUNT_COLUMNS = [
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "good_lost",
    "toxic_lost",
]


def flag_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, the `STANDARD_FILTERS` flags, `is_good` and `is_toxic` for each row.

    Filters are evaluated on the full text, with null treated as empty. `is_copy` is true when a smaller id has the same
    text, so it is false for repeated rows of the smallest id and for rows with a null id. A document is good or toxic
    if any of its labels says so. Other columns are ignored. The text column is read once and never shuffled.
    """
    texts = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    tokenized = texts.withColumn(
        "words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    )
    n_words = F.size("words").cast("long")
    n_chars = F.length("text").cast("long")
    n_capitals = F.regexp_count("text", F.lit("[A-Z]")).cast("long")
    text_flags = tokenized.select(
        "doc_id",
        "lang",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        (n_words < MIN_WORDS).alias("is_short"),
        (
            100 * F.size(F.array_distinct("words")).cast("long")
            < MIN_DISTINCT_PERCENT * n_words
        ).alias("is_repetitive"),
        (100 * n_capitals > MAX_CAPITALS_PERCENT * n_chars).alias("is_shouting"),
        F.col("text").rlike(SYMBOL_PATTERN).alias("has_symbols"),
    )
    text_flags = materialize(text_flags, "judged-texts")
    duplicates = aggregate_by_key(
        text_flags, ["digest"], first_id="min(doc_id)", copies="count(*)"
    ).filter("copies > 1")
    label_flags = aggregate_by_key(
        labels,
        ["doc_id"],
        is_good="bool_or(quality = 1)",
        is_toxic="bool_or(toxic = 1)",
    )
    joined = text_flags.join(label_flags, "doc_id", "left").join(
        materialize(duplicates, "copied-texts"), "digest", "left"
    )
    flagged = joined.withColumn("is_copy", F.col("doc_id") > F.col("first_id"))
    return flagged.select(
        "doc_id", "lang", *STANDARD_FILTERS.values(), "is_good", "is_toxic"
    ).fillna(False)


def audit_filter_orders(
    df: DataFrame,
    fail_conditions: Mapping[str, Column | str],
    group_col: Column | str,
    good_col: Column | str = "is_good",
    toxic_col: Column | str = "is_toxic",
) -> DataFrame:
    """Return filter metrics for each `part`, `filter_order` and `step`, including steps with zero counts.

    `fail_conditions` maps each filter's letter to its failure condition, and `part` is the value of `group_col`.

    `kept` counts the rows remaining after the step and `removed` the rows it drops, of which `good_lost` were good and
    `toxic_lost` were toxic. `redundant` counts rows that fail the step's filter but were removed earlier, and
    `unique_fails` counts rows that fail only this filter. `shapley` sums the filter's removals over all orders; divide
    it by the number of orders to get the filter's Shapley value.

    A null condition is treated as false and a null group as the empty string. Duplicate rows are each counted, other
    columns are ignored, and empty input gives empty output.
    """
    if not 0 < len(fail_conditions) <= MAX_FILTERS or not all(
        len(letter) == 1 and letter.isalpha() for letter in fail_conditions
    ):
        raise ValueError(
            f"Give 1 to {MAX_FILTERS} filters, each under a single letter."
        )
    mask = sum(
        F.when(F.coalesce(cond), 1 << i).otherwise(0)
        for i, cond in enumerate(fail_conditions.values())
    )
    masked = df.select(group_col, mask, good_col, toxic_col).toDF(
        "part", "mask", "good", "toxic"
    )
    masked = masked.withColumn("part", F.expr("coalesce(string(part), '')"))
    counts = aggregate_by_key(
        masked,
        ["part", "mask"],
        documents="count(*)",
        good="count_if(good)",
        toxic="count_if(toxic)",
    )
    cells = aggregate_by_key(
        counts, ["part"], cells="collect_list(struct(mask, documents, good, toxic))"
    )

    recursive_df = df.sparkSession.sql(
        _FILTER_ORDERS_SQL,
        cells=materialize(cells, "mask-cells"),
        letters="".join(fail_conditions),
    )
    prefixes = materialize(recursive_df, "filter-prefixes")
    orders = prefixes.filter(F.length("prefix") == len(fail_conditions)).selectExpr(
        "part",
        "prefix AS filter_order",
        f"explode(sequence(1, {len(fail_conditions)})) AS step",
    )
    steps = orders.withColumn("prefix", F.left("filter_order", "step")).join(
        prefixes, ["part", "prefix"]
    )
    shapley_expr = "sum(removed) OVER (PARTITION BY part, right(prefix, 1)) AS shapley"
    return steps.selectExpr(
        "part", "filter_order", "step", *_COUNT_COLUMNS, shapley_expr
    )
