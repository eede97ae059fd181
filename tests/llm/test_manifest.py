"""Test the manifest against an in-memory Merkle tree and check that only changed documents fail. Texts are synthetic."""

import hashlib

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.samples import EDGE_CASE_ROWS, with_clashing_columns
from tests.support import Configure, get_final_plan, to_sorted_tuples
from ticketrail.llm.manifest import build_manifest, proof_digest, verify_documents


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        rows, "doc_id long, source string, lang string, n_chars long, text string"
    ).coalesce(2)


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def compute_leaf_hash(row: tuple) -> str:
    return digest(
        *[
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in row
        ]
    )


def compute_root_and_proof(
    nodes: list[str], index: int, fanout: int
) -> tuple[str, list[str]]:
    """Return the Merkle root and the sibling hashes on the path from the node at `index` to the root."""
    siblings = []
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        index, offset = divmod(index, fanout)
        siblings += groups[index][:offset] + groups[index][offset + 1 :]
        nodes = [digest(*group) for group in groups]
    return nodes[0], siblings


def build_reference_manifest(rows: list[tuple], fanout: int = 3) -> list[tuple]:
    """Return the expected (doc_id, leaf, subroot, root, proof digest) for each row."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], compute_leaf_hash(row))
    )
    subtrees = [
        [(row[0], compute_leaf_hash(row)) for row in sorted_rows if row[1] == source]
        for source in sources
    ]
    subroots = [
        compute_root_and_proof([leaf for _, leaf in subtree], 0, fanout)[0]
        for subtree in subtrees
    ]
    entries = []
    for source_index, subtree in enumerate(subtrees):
        root, subroot_proof = compute_root_and_proof(subroots, source_index, fanout)
        for leaf_index, (doc_id, leaf) in enumerate(subtree):
            subroot, leaf_proof = compute_root_and_proof(
                [leaf for _, leaf in subtree], leaf_index, fanout
            )
            entries.append(
                (doc_id, leaf, subroot, root, digest(*leaf_proof, *subroot_proof))
            )
    return sorted(entries, key=str)


def summary(manifest: DataFrame) -> list[tuple]:
    return sorted(
        to_sorted_tuples(
            manifest.select("doc_id", "leaf", "subroot", "root", proof_digest())
        ),
        key=str,
    )


# Sizes cover a single leaf, full trees and full trees plus one leaf. The last two names sort differently in UTF-8
# and UTF-16.
SOURCE_SIZES = {
    None: 2,
    "": 1,
    "Web": 3,
    "web": 28,
    "books": 9,
    "\uffee": 10,
    "\U0001f600": 4,
}
SOURCES = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
ROWS = [
    ((n * 37) % 101 - 50, source, "aa", n, f"né\n{n}")
    for n, source in enumerate(SOURCES)
]


@pytest.fixture(scope="module")
def manifest(spark: SparkSession) -> DataFrame:
    return build_manifest(table(spark, ROWS))


def test_roots_and_proofs_match_reference(manifest: DataFrame) -> None:
    assert summary(manifest) == build_reference_manifest(ROWS)


def test_custom_fanout_without_broadcast_joins_or_partition_coalescing(
    spark: SparkSession, configure: Configure
) -> None:
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert summary(
        build_manifest(table(spark, ROWS[::-1]), fanout=6)
    ) == build_reference_manifest(ROWS, 6)


def test_only_changed_and_missing_documents_fail_verification(
    spark: SparkSession, manifest: DataFrame
) -> None:
    edited_row = (*ROWS[20][:4], "other")
    current_rows = [
        *ROWS[1:20],
        edited_row,
        *ROWS[21:],
        ROWS[30],
        (999, "web", "aa", 3, "new"),
    ]
    verification_df = verify_documents(table(spark, current_rows), manifest)
    root_after_edit = build_reference_manifest([*ROWS[:20], edited_row, *ROWS[21:]])[0][
        3
    ]
    assert verification_df.count() == len(ROWS)
    assert dict(
        to_sorted_tuples(
            verification_df.filter("NOT verified"), "doc_id", "folded_root"
        )
    ) == {
        ROWS[0][0]: None,
        edited_row[0]: root_after_edit,
    }
    assert "Python" not in get_final_plan(verification_df)


def test_each_edge_case_row_gets_a_leaf_and_passes_verification(
    spark: SparkSession,
) -> None:
    rows = [(doc_id, None, None, None, text) for doc_id, text in EDGE_CASE_ROWS]
    docs = with_clashing_columns(table(spark, rows))
    verification_df = verify_documents(docs, build_manifest(docs))
    assert summary(verification_df.filter("verified")) == build_reference_manifest(rows)


@pytest.mark.parametrize("size", [0, 1])
def test_single_leaf_is_root_and_empty_input_returns_no_rows(
    spark: SparkSession, size: int
) -> None:
    docs = table(spark, ROWS[:size])
    leaf = compute_leaf_hash(ROWS[0])
    verification_df = verify_documents(docs, build_manifest(docs))
    assert (
        summary(verification_df.filter("verified"))
        == [(ROWS[0][0], leaf, leaf, leaf, digest())][:size]
    )


def test_rejects_fanout_of_one(spark: SparkSession) -> None:
    with pytest.raises(ValueError, match="two children"):
        build_manifest(table(spark, ROWS), fanout=1)
