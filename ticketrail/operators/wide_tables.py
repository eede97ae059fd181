"""Per-store wide CSV tables, each with its own schema, all written and read back by a single Spark job.

A DataFrame has one schema, so writing these tables directly would require either a job per store or the union of all
stores' columns. Instead, each row's pivot values are packed into an array and expanded to columns only in the CSV text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketrail.keys import STORE_KEYS
from ticketrail.operators.grouping import aggregate_by_key, union_by_name
from ticketrail.operators.pivot import MAX_COLUMNS, find_pivot_columns
from ticketrail.sources.csv_format import WRITE_OPTIONS
from ticketrail.sources.csv_records import read_csv
from ticketrail.sources.outputs import Outputs
from ticketrail.sources.schemas import BIGINT, INT, TEXT, extend_schema


@dataclass(frozen=True)
class WideTables:
    """Per-store tables under `name`, with the `fixed` columns followed by a count per measure and value of `column`.

    The fixed columns must include the store key and must not contain strings. Each table is a single file, so its row
    count should be bounded, e.g. one row per 15-minute interval. Pivot column metadata is stored in `<name>_columns`.
    """

    outputs: Outputs
    name: str
    fixed: StructType
    column: str

    def write(
        self,
        df: DataFrame,
        cells: DataFrame,
        keys: Sequence[str],
        measures: Sequence[str],
        max_columns: int = MAX_COLUMNS,
    ) -> None:
        """Overwrite the tables for the stores in this run.

        `cells` holds at most one row of measures per key of `df` and pivot value; missing combinations default to 0.
        Nothing is written if any table would exceed `max_columns`.
        """
        metadata = find_pivot_columns(
            cells, self.column, measures, self.fixed.names, STORE_KEYS, max_columns
        )
        sorted_sql = f"sort_array(collect_list(struct(position, column_name, {self.column} AS value)))"
        layouts = aggregate_by_key(
            metadata,
            STORE_KEYS,
            names=f"{sorted_sql}.column_name",
            own=f"array_distinct({sorted_sql}.value)",
        )

        counts = F.concat_ws(
            ",", *[F.coalesce(measure, F.lit(0)).cast("string") for measure in measures]
        )
        lookup = aggregate_by_key(
            cells,
            keys,
            found=F.map_from_entries(
                F.collect_list(F.struct(F.array(self.column), counts))
            ),
        )
        zeros = ",".join("0" * len(measures))
        pivot_fields = F.expr(
            f"transform(own, value -> coalesce(found[array(value)], '{zeros}'))"
        )
        line = F.concat_ws(
            ",", F.to_csv(F.struct(*self.fixed.names), WRITE_OPTIONS), pivot_fields
        )
        body = (
            df.join(lookup, list(keys), "left")
            .join(layouts, STORE_KEYS, "left")
            .select(*keys, line.alias("line"))
        )
        header = F.concat_ws(",", F.lit(",".join(self.fixed.names)), "names").alias(
            "line"
        )
        headers = (
            df.select(*STORE_KEYS)
            .distinct()
            .join(layouts, STORE_KEYS, "left")
            .select(*STORE_KEYS, header)
        )

        lines = union_by_name([headers, body.withColumn("is_row", F.lit(True))])
        self.outputs.write_lines_by_store(self.name, lines, ["is_row", *keys])
        self.outputs.write_by_store(f"{self.name}_columns", metadata)

    @property
    def columns(self) -> DataFrame:
        """Pivot column metadata: the `position`, pivot value and `measure` for each store and `column_name`."""
        column_types = {
            "store_key": BIGINT,
            "column_name": TEXT,
            "position": INT,
            self.column: TEXT,
            "measure": TEXT,
        }
        return self.outputs.read(
            f"{self.name}_columns", extend_schema(StructType(), **column_types)
        )

    def of_store(self, store_key: int) -> DataFrame:
        """Read one store's table with typed columns."""
        store_columns = (
            self.columns.filter(F.col("store_key") == store_key)
            .orderBy("position")
            .collect()
        )
        schema = extend_schema(
            self.fixed, **{row["column_name"]: BIGINT for row in store_columns}
        )
        return read_csv(
            self.outputs.spark,
            (self.outputs.folder / self.name / f"store_key={store_key}").path,
            schema,
        )

    def cells(self) -> DataFrame:
        """Read and unpivot the tables for the stores in this run, returning one row per `cell`.

        Each row includes the fixed columns and the `columns` metadata, matched by the column name in the file's header.
        """
        lines = self.outputs.read_lines(self.name)
        is_header = F.col("line").startswith(",".join(self.fixed.names))
        pivot_fields = F.posexplode(
            F.expr(f"slice(split(line, ','), {len(self.fixed) + 1}, length(line))")
        )
        headers = lines.filter(is_header).select(
            *STORE_KEYS, pivot_fields.alias("place", "column_name")
        )
        fixed_fields = F.from_csv(
            F.substring_index("line", ",", len(self.fixed)),
            self.fixed.toDDL(),
            WRITE_OPTIONS,
        )
        rows = lines.filter(~is_header).select(fixed_fields.alias("fixed"), "line")
        cells = rows.select("fixed.*", pivot_fields.alias("place", "cell")).withColumn(
            "cell", F.col("cell").cast(BIGINT)
        )
        return cells.join(
            headers.join(self.columns, [*STORE_KEYS, "column_name"]),
            [*STORE_KEYS, "place"],
        ).drop("place")
