"""Merkle manifest for a corpus: a single root hash covering all documents, with a short inclusion proof for each.

Each source has a tree over its documents, and a top-level tree combines the sources. Each level is built as a pivot:
conditional aggregates place a parent's children in one column per slot. The concatenated slots hash to the parent, and
a child's siblings are the other slots. No group exceeds the fanout, so a very large source does not cause skew. Proofs
are propagated top-down from the root, so each level is joined only once, at its own row count.

Hashes are SHA-256 over lowercase hex strings. Siblings are stored as binary, which halves the proof size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.llm.support.ordering import with_row_number
from ticketrail.operators.grouping import aggregate_by_key, union_by_name
from ticketrail.sources.folders import Folder
from ticketrail.sources.scratch import materialize, workspace

FANOUT = 3
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Positions are contiguous, so if the first sibling group has a single child, that child is the root of its tree.
_IS_ROOT_SQL = "parent = 0 AND slot1 IS NULL"
_EMPTY_PROOF_SQL = "CAST(array() AS ARRAY<STRUCT<before: BINARY, after: BINARY>>)"


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash a row's fields, encoding each as `<UTF-8 byte length>:<text>`, or as `-` if null."""
    cols = [F.col(name).cast("string") for name in fields]
    encoded = [
        F.coalesce(
            F.concat(F.octet_length(col).cast("string"), F.lit(":"), col), F.lit("-")
        )
        for col in cols
    ]
    return F.sha2(F.concat(*encoded), 256)


def compute_root_from_proof(leaf: Column, proof: Column | str = "proof") -> Column:
    """Recompute the Merkle root from a leaf hash and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(
            F.concat(_to_hex(step.before), acc, _to_hex(step.after)), 256
        ),
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Hash all siblings in a proof, ordered bottom-up and left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: _to_hex(F.concat(step.before, step.after))),
            "",
        ),
        256,
    )


def build_manifest(
    docs: DataFrame, fanout: int = FANOUT, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Build and materialize one row per document: `doc_id`, `leaf`, its source's `subroot`, `root` and `proof`.

    Leaves are sorted by ID within each source, and subroots by source in byte order. Each group of `fanout` consecutive
    nodes (possibly fewer at the end of a level) is hashed into a parent until one node remains. For each level, the
    proof lists the siblings `before` and `after` the node on the document's path.

    Null IDs and the null source sort first. Rows with the same ID are ordered by leaf hash, and each duplicate row gets
    its own leaf. Texts are hashed in full regardless of length, and null hashes differently from an empty string. Other
    columns are ignored. Empty input produces empty output.
    """
    if fanout < 2:
        raise ValueError("A parent needs room for at least two children.")
    tree_key = F.coalesce(F.concat(F.lit("+"), "source"), F.lit("")).alias("tree")
    leaves = docs.select(
        tree_key,
        F.col("doc_id").alias("owner"),
        F.unhex(leaf_digest(fields)).alias("digest"),
    )
    with workspace(docs.sparkSession) as folder:
        source_trees = _Trees.over(leaves, fanout, folder)
        subroots = source_trees.tops.selectExpr(
            "'' AS tree", "struct(tree, level) AS owner", "digest"
        )
        corpus_tree = _Trees.over(subroots, fanout, folder)
        root = corpus_tree.tops.selectExpr(
            "tree", "level", "digest AS root", f"{_EMPTY_PROOF_SQL} AS proof"
        )
        source_proofs = corpus_tree.hand_down(root).selectExpr(
            "owner.*", "digest AS subroot", "root", "proof"
        )
        leaf_proofs = source_trees.hand_down(
            materialize(source_proofs, "subroots", folder)
        )
        manifest = leaf_proofs.withColumnsRenamed({"owner": "doc_id", "digest": "leaf"})
        hex_cols = [
            _to_hex(F.col(name)).alias(name) for name in ("leaf", "subroot", "root")
        ]
        return materialize(
            manifest.select("doc_id", *hex_cols, "proof"), "manifest", compact=True
        )


def verify_documents(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Return the manifest with `folded_root`, the root recomputed from each document in `docs`, and a `verified` flag.

    A missing document gets a null `folded_root` and fails verification. For null or duplicate IDs, a row is verified
    if any document with that ID still matches its leaf; otherwise the smallest of that ID's leaves not in the manifest
    is used instead. Documents not listed in the manifest are ignored. Only changed leaves are joined to the proofs.
    """
    actual = materialize(
        docs.select("doc_id", leaf_digest(fields).alias("leaf")),
        "present-leaves",
        compact=True,
    )
    expected = manifest.select("doc_id", "leaf")
    combined = union_by_name(
        [
            expected.withColumn("is_listed", F.lit(True)),
            actual.withColumn("is_listed", F.lit(False)),
        ]
    )
    keyed = combined.withColumn("id", F.struct("doc_id"))
    status = aggregate_by_key(
        keyed,
        ["id", "leaf"],
        is_lost="bool_and(is_listed)",
        is_new="NOT bool_or(is_listed)",
    )
    unmatched = materialize(status.filter("is_lost OR is_new"), "unmatched-leaves")
    replacements = aggregate_by_key(
        unmatched.filter("is_new"), ["id"], successor="min(leaf)"
    )
    changes = (
        unmatched.filter("is_lost")
        .join(replacements, "id", "left")
        .select("leaf", "is_lost", "successor")
    )

    joined = manifest.join(materialize(changes, "changed-leaves"), "leaf", "left")
    recomputed = joined.select(
        *manifest.columns,
        compute_root_from_proof(F.expr("if(is_lost, successor, leaf)")).alias(
            "folded_root"
        ),
    )
    return recomputed.withColumn("verified", F.expr("folded_root <=> root"))


def _to_hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


@dataclass(frozen=True)
class _Trees:
    """Merkle trees stored bottom-up by level, with one row per `tree` and `parent` and its children in `slots`."""

    levels: list[DataFrame]
    slots: list[str]

    @classmethod
    def over(cls, leaves: DataFrame, fanout: int, folder: Folder) -> "_Trees":
        """Build each `tree` from its leaves' `digest`, ordered by `owner`. All trees share one job per level."""
        nodes = with_row_number(leaves, "tree", ["owner", "digest"], "position")
        max_leaf_count = nodes.selectExpr("coalesce(max(position), 0) + 1").first()[0]
        slots = [f"slot{slot}" for slot in range(fanout)]
        levels = []
        while True:
            pivot_cols = (
                {"slot": "digest"} if levels else {"slot": "digest", "owner": "owner"}
            )
            pivot_aggs = {
                f"{prefix}{slot}": f"max({column}) FILTER (WHERE position % {fanout} = {slot})"
                for prefix, column in pivot_cols.items()
                for slot in range(fanout)
            }
            children = nodes.withColumn("parent", F.expr(f"position div {fanout}"))
            levels.append(
                materialize(
                    aggregate_by_key(children, ["tree", "parent"], **pivot_aggs),
                    "level",
                    folder,
                )
            )
            if fanout ** (len(levels) - 1) >= max_leaf_count:
                return cls(levels, slots)
            digest = F.unhex(F.sha2(_to_hex(_concat_slots(slots)), 256)).alias("digest")
            nodes = (
                levels[-1]
                .filter(f"NOT ({_IS_ROOT_SQL})")
                .select("tree", F.col("parent").alias("position"), digest)
            )

    @property
    def tops(self) -> DataFrame:
        """The root `digest` and `level` of each `tree`."""
        return union_by_name(
            level_df.filter(_IS_ROOT_SQL).selectExpr(
                "tree", f"{level} AS level", "slot0 AS digest"
            )
            for level, level_df in enumerate(self.levels)
        )

    def hand_down(self, roots: DataFrame) -> DataFrame:
        """Propagate each `tree`'s root `proof` downward, returning every leaf's `owner`, `digest` and full `proof`.

        Any other columns in `roots`, except `level`, are copied to the tree's leaves.
        """
        inherited_cols = roots.drop("level", "proof").columns

        def get_roots_at(level: int) -> DataFrame:
            return roots.filter(f"level = {level}").selectExpr(
                *inherited_cols, "proof", "0L AS parent"
            )

        parents = get_roots_at(len(self.levels) - 1)
        for level in range(len(self.levels) - 2, 0, -1):
            children = self._children(
                self.levels[level].join(parents, ["tree", "parent"]), inherited_cols
            )
            parents = children.selectExpr(
                *inherited_cols, "proof", "position AS parent"
            ).union(get_roots_at(level))

        level_df = self.levels[0]
        output_cols = [*inherited_cols, "proof", "owner", "digest"]
        leaves = self._children(
            level_df.filter(f"NOT ({_IS_ROOT_SQL})").join(parents, ["tree", "parent"]),
            inherited_cols,
        )
        singletons = level_df.filter(_IS_ROOT_SQL).join(
            get_roots_at(0), ["tree", "parent"]
        )
        return leaves.select(*output_cols).union(
            singletons.select(*inherited_cols, "proof", "owner0", "slot0")
        )

    def _children(
        self, level_df: DataFrame, inherited_cols: Sequence[str]
    ) -> DataFrame:
        """Unpivot a level into one row per child, prepending each child's siblings to its parent's proof."""

        def build_child(slot: int) -> Column:
            before = _concat_slots(self.slots[:slot])
            after = _concat_slots(self.slots[slot + 1 :])
            siblings = F.struct(before.alias("before"), after.alias("after"))
            owner_cols = (
                [F.col(f"owner{slot}").alias("owner")]
                if "owner0" in level_df.columns
                else []
            )
            position = (F.col("parent") * len(self.slots) + slot).alias("position")
            return F.struct(
                position,
                F.col(self.slots[slot]).alias("digest"),
                siblings.alias("siblings"),
                *owner_cols,
            )

        children = level_df.select(
            *inherited_cols,
            "proof",
            F.inline(F.array(*map(build_child, range(len(self.slots))))),
        )
        return children.filter("digest IS NOT NULL").withColumn(
            "proof", F.concat(F.array("siblings"), "proof")
        )


def _concat_slots(slots: Sequence[str]) -> Column:
    return F.concat(F.lit(b""), *[F.coalesce(name, F.lit(b"")) for name in slots])
