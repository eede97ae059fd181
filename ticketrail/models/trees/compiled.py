"""Grow trees with the Java UDF in `Growth.java`, which produces the same trees as NumPy several times faster.

The source is compiled on first use with Spark's bundled Janino compiler and shipped to the executors with `ADD JAR`,
so there is nothing to build or install. Sessions that do not allow this fall back to NumPy.
"""

import logging
import tempfile
import threading
import zipfile
from collections.abc import Iterator, Sequence
from importlib import resources
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F

from ticketrail.models.blocks import (
    FAN_IN,
    Blocks,
    matrix_to_list_array,
    deserialize,
    keyed_schema,
    serialize,
    build_result_table,
)
from ticketrail.models.trees.binning import BINNED_ROWS_SCHEMA, Bins, TrainingSets
from ticketrail.models.trees.ensembles import (
    SAMPLE_LIMIT,
    Ensemble,
    sampling_multiplier,
)
from ticketrail.models.trees.histograms import BinnedBlock
from ticketrail.models.trees.nodes import NODE_SCHEMA
from ticketrail.models.trees.single_block import cogroup_by_task, build_node_table
from ticketrail.sources.folders import Folder

log = logging.getLogger(__name__)

# Number of values the Java UDF returns per node.
_VALUES_PER_NODE = 7

# Maximum combined size of the histograms and one stage's nodes for choosing multi-block models' splits on the driver.
_MOST_NUMBERS = 1 << 23

# Each tree level waits for its slowest block. Aggregating this many rows takes about as long as launching its job.
_SPREAD_ROWS = 200_000

_classes: WeakKeyDictionary[SparkSession, JavaObject | None] = WeakKeyDictionary()
_jar_folders: list[tempfile.TemporaryDirectory] = []
_lock = threading.Lock()


def is_available(spark: SparkSession) -> bool:
    """Return whether the Java UDF is available in this session. The first call tries to load it."""
    with _lock:
        if spark not in _classes:
            try:
                spark.sql(f'ADD JAR "{_jar(spark).as_uri()}"')
                loader = spark._jsparkSession.sharedState().jarClassLoader()
                _classes[spark] = loader.loadClass("ticketrail.trees.Growth")
            except (Py4JError, PySparkException) as exc:
                log.warning(
                    "Growing trees in NumPy, which is slower, as no Java function can be added: %s",
                    exc,
                )
                _classes[spark] = None
        return _classes[spark] is not None


def grow_in_tasks(
    rows: DataFrame,
    sets: TrainingSets,
    ensemble: Ensemble,
    leaf_sizes: Sequence[int],
    trees: range,
    tasks: int,
) -> DataFrame:
    """Grow `trees` for single-block keys in one stage, returning the nodes and the rows with updated residuals."""
    blocks = _pack_blocks(cogroup_by_task(rows, sets, tasks), sets, "task").withColumn(
        "block", F.lit(0).cast("long")
    )
    return _grow_from_blocks(
        blocks,
        sets,
        _create_java_grower(rows.sparkSession, ensemble, leaf_sizes, trees),
        len(leaf_sizes),
    )


def can_grow_across_blocks(
    sets: TrainingSets, ensemble: Ensemble, leaf_sizes: Sequence[int], stage_trees: int
) -> bool:
    """Return whether there are few enough keys for `grow_across_blocks`, regardless of their row counts."""
    histogram_size = sets.bins.count() * min(ensemble.grown_together, stage_trees)
    nodes_size = sets.sizes.count() * stage_trees * 2 * _VALUES_PER_NODE
    return (histogram_size + nodes_size) * len(
        leaf_sizes
    ) * 2**ensemble.depth <= _MOST_NUMBERS


def grow_across_blocks(
    rows: DataFrame,
    sets: TrainingSets,
    ensemble: Ensemble,
    leaf_sizes: Sequence[int],
    trees: range,
    block_rows: int,
    folder: Folder,
) -> DataFrame:
    """Like `grow_in_tasks`, for a few keys of many blocks each.

    The blocks stay cached with their rows parted by node. A level is one small job that adds up their histograms, with
    no query to plan and nothing written. Only those sums reach the submitting machine, which picks the splits.
    """
    spark, keys = rows.sparkSession, list(sets.keys)
    blocks = Blocks.sized(
        rows, sets.sizes, keys, "ticket", min(block_rows, _SPREAD_ROWS)
    )
    offsets_df = blocks.counts.selectExpr(
        *keys, f"sum(blocks) OVER (ORDER BY {', '.join(keys)}) - blocks AS task"
    )
    packed_df = _pack_blocks(blocks.beside(sets.bins), sets, "block").join(
        F.broadcast(offsets_df), keys
    )
    n_partitions = min(blocks.counts.agg(F.sum("blocks")).first()[0], blocks.tasks)
    partitioned_jdf = packed_df.repartitionById(
        n_partitions, F.expr("int(task + block)")
    )._jdf
    # Write the blocks out so they survive executor loss and tasks do not carry the lineage that packed them.
    path = folder.unique_child("blocks").path
    partitioned_jdf.javaRDD().saveAsObjectFile(path)
    grower = _create_java_grower(spark, ensemble, leaf_sizes, trees)
    blocks_jrdd = spark._jsc.objectFile(path, 1)
    grower.chooseTogether(blocks_jrdd, min(ensemble.grown_together, len(trees)), FAN_IN)
    reloaded_df = DataFrame(
        spark._jsparkSession.createDataFrame(blocks_jrdd, partitioned_jdf.schema()),
        spark,
    )
    return _grow_from_blocks(reloaded_df, sets, grower, len(leaf_sizes))


def _jar(spark: SparkSession) -> Path:
    """Return the JAR's path, compiling it on first use into a temporary directory that lasts until the process exits."""
    if not _jar_folders:
        _jar_folders.append(tempfile.TemporaryDirectory(prefix="ticketrail-"))
    jar_path = Path(_jar_folders[0].name, "ticketrail-trees.jar")
    if not jar_path.exists():
        compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
        compiler.cook(
            resources.files(__package__).joinpath("Growth.java").read_text("utf-8")
        )
        classes = dict(compiler.getBytecodes())
        with zipfile.ZipFile(jar_path, "w") as archive:
            for name, bytecode in classes.items():
                archive.writestr(f"{name.replace('.', '/')}.class", bytecode)
    return jar_path


def _create_java_grower(
    spark: SparkSession, ensemble: Ensemble, leaf_sizes: Sequence[int], trees: range
) -> JavaObject:
    if not is_available(spark):
        raise RuntimeError("The session does not allow Java functions.")
    arrays = _encode_arrays(
        "<u8",
        leaf_sizes,
        np.concatenate([sampling_multiplier(tree) for tree in trees]),
        [SAMPLE_LIMIT],
    )
    ensemble_flags = ensemble.corrects_residuals, ensemble.samples_rows
    grower = _classes[spark].newInstance()
    grower.configure(
        int(ensemble.depth),
        trees.start,
        float(ensemble.weight),
        *ensemble_flags,
        arrays,
    )
    return grower


def _encode_arrays(kind: str, *arrays: np.ndarray | Sequence[float]) -> bytes:
    """Serialize the arrays with NumPy dtype `kind`, each prefixed with its length."""
    return b"".join(
        np.size(values).to_bytes(4, "little") + np.asarray(values, kind).tobytes()
        for values in arrays
    )


def _encode_block(block: BinnedBlock) -> bytes:
    """Serialize a block for the Java UDF. Bin indices become offsets into a histogram with two values per bin."""

    def to_offset_quads(bin_indices: np.ndarray) -> list[np.ndarray]:
        padded = np.full(
            (len(bin_indices) + -len(bin_indices) % 4, bin_indices.shape[1]),
            len(block.bins),
            np.int32,
        )
        padded[: len(bin_indices)] = bin_indices
        return [2 * padded[start : start + 4].T for start in range(0, len(padded), 4)]

    row_bins, mix_bins, mix_ids = block.by_mix()
    row_quads = to_offset_quads(row_bins)
    mix_quads = to_offset_quads(mix_bins)
    header = [mix_bins.shape[1], len(row_quads), len(mix_quads), len(block.residuals)]
    parts = [
        _encode_arrays(
            "<i4",
            header,
            block.bins.inputs,
            [*block.first_bins, len(block.bins)],
            block.zero_bins,
        ),
        _encode_arrays("<f8", [block.bins.quantum]),
        _encode_arrays("<i8", block.tickets),
        _encode_arrays("<i4", mix_ids, *row_quads, *mix_quads),
        _encode_arrays("<f8", *block.residuals),
    ]
    return b"".join(parts)


def _pack_blocks(
    cogrouped: PandasCogroupedOps, sets: TrainingSets, id_col: str
) -> DataFrame:
    """Serialize each block into one row: `arrays` for the Java UDF, plus `rows` and `bins` for decoding its output."""
    keys, columns = sets.keys, sets.columns

    def pack(table: pa.Table, bins: pa.Table) -> pa.Table:
        block = BinnedBlock(table, bins)
        block.find_mixes(columns)
        tables = {"rows": table.select([*keys, "ticket", "cells"]), "bins": bins}
        serialized = {name: [serialize(content)] for name, content in tables.items()}
        return build_result_table(
            bins,
            keys,
            arrays=[_encode_block(block)],
            **serialized,
            **{id_col: [bins[id_col][0].as_py()]},
        )

    schema = keyed_schema(
        sets.sizes, keys, f"arrays binary, rows binary, bins binary, {id_col} long"
    )
    return cogrouped.applyInArrow(pack, schema)


def _grow_from_blocks(
    blocks: DataFrame, sets: TrainingSets, grower: JavaObject, n_leaf_sizes: int
) -> DataFrame:
    """Run `grower` on each block and return the union of the tree nodes and the binned rows with updated residuals."""
    keys = sets.keys
    schema = keyed_schema(sets.sizes, sets.keys, f"{NODE_SCHEMA}, {BINNED_ROWS_SCHEMA}")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in (record for batch in batches for record in zip(*batch.columns)):
            rows, bins, udf_output = (value.as_buffer() for value in record)
            rows, bins = deserialize(rows), deserialize(bins)
            residuals, node_values = np.split(
                np.frombuffer(udf_output, "<f8"), [n_leaf_sizes * len(rows)]
            )
            nodes = build_node_table(
                bins,
                keys,
                Bins.of(bins),
                *node_values.reshape(-1, _VALUES_PER_NODE).T.copy(),
            )
            rows = rows.append_column(
                "residuals",
                matrix_to_list_array(residuals.reshape(n_leaf_sizes, -1).T.copy()),
            )
            yield from pa.concat_tables(
                [nodes, rows], promote_options="default"
            ).to_batches()

    output_col = Column(grower.of(F.struct("task", "block", "arrays")._jc))
    return blocks.select("rows", "bins", output_col.alias("grown")).mapInArrow(
        unpack, schema
    )
