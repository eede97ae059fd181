"""SpotSigs document fingerprints (Theobald, Siddharth and Paepcke, 2008), using only DataFrame functions.

Stop words are frequent in prose and rare in menus and advertisements, so they serve as anchors. A spot signature is an
anchor plus the chain of content words that follows it, and a text's fingerprint is its set of signatures.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.llm.support.components import connected_components
from ticketrail.sources.folders import Folder
from ticketrail.sources.scratch import materialize, workspace

# Articles, auxiliaries and the most common prepositions and conjunctions of English, German, French and Spanish.
COMMON_WORDS = frozenset("""
    a an the is are was were be been have has had do does did can will of and to in that it for on with
    der die das den dem des ein eine ist sind war hat und zu von mit
    le la les un une du de est sont et que pour
    el los las una del es son y en por con
    """.split())

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_ROUNDING_TOLERANCE = 1e-9
_INDEX_KEY_COLUMNS = ["partition", "signature"]


@dataclass(frozen=True)
class SpotSigs:
    """Extract and compare spot signatures.

    A chain takes every `distance`-th content word after an anchor until it has `chain_length` words or the text
    ends. Fingerprints match when their Jaccard similarity is at least `threshold`.
    """

    anchors: frozenset[str] = COMMON_WORDS
    chain_length: int = 2
    distance: int = 1
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.chain_length < 1 or self.distance < 1 or not 0 < self.threshold < 1:
            raise ValueError(
                "Chain length and distance must be positive, and the threshold between 0 and 1."
            )

    def signatures(self, text: Column) -> Column:
        """Return the sorted, distinct 64-bit signatures of a text, ignoring case and punctuation.

        The start of a text counts as an anchor. If no other anchor has a chain, as in a list, a log or another
        language, every content word is also used as an anchor so that the fingerprint covers the whole text. A text
        with no content words gets a single signature, the hash of the full text. Null is treated as empty.
        """
        full_text = F.coalesce(text, F.lit(""))
        fallback = F.array(F.xxhash64(F.lit(" "), full_text))

        def from_words(words: Column) -> Column:
            def from_content_words(content_words: Column) -> Column:
                return F.when(
                    F.size(content_words) > 0, self._spots(words, content_words)
                ).otherwise(fallback)

            return _evaluate_once(
                F.filter(words, lambda word: ~self._is_anchor(word)), from_content_words
            )

        return F.sort_array(
            F.array_distinct(
                _evaluate_once(
                    F.regexp_extract_all(F.lower(full_text), F.lit(_WORD_PATTERN), 0),
                    from_words,
                )
            )
        )

    def length_partition(self, signatures: Column) -> Column:
        """Bucket sets by length so that matching sets fall in the same or adjacent buckets."""
        return F.floor(
            F.log(F.size(signatures)) / (_ROUNDING_TOLERANCE - math.log(self.threshold))
        ).cast("int")

    def matches(self, left: Column, right: Column) -> Column:
        """Return whether two sets meet the threshold, skipping the intersection if their lengths rule out a match."""
        lengths_fit = self._lengths_fit(F.size(left), F.size(right))
        return F.when(lengths_fit, jaccard(left, right) >= self.threshold).otherwise(
            False
        )

    def classes(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Cluster near-duplicates, returning each document's `class_id` (its cluster's minimum key) and `class_size`.

        The result equals that of an all-pairs comparison. Identical fingerprints are deduplicated, and each is first
        compared only with the leader (minimum node) of each of its posting lists, which connects most near-duplicates
        at linear cost. After that, only fingerprints that are not yet connected are compared.

        Null text is treated as empty, repeated rows count as duplicates, and null keys sort last. Other columns are
        dropped, and empty input gives empty output.
        """
        with workspace(docs.sparkSession) as folder:
            fingerprints = docs.select(
                F.col(key).alias("key"),
                self.signatures(F.col(text)).alias("signatures"),
            )
            fingerprints = materialize(
                fingerprints.withColumn(
                    "node", F.md5(signatures_to_hex(F.col("signatures")))
                ),
                "signed",
                folder,
            )
            signature_sets = materialize(
                fingerprints.drop("key").dropDuplicates(["node"]), "sets", folder
            )
            index = materialize(self._index(signature_sets, folder), "index", folder)

            leaders = materialize(
                index.groupBy(*_INDEX_KEY_COLUMNS).agg(F.min("node").alias("target")),
                "leaders",
                folder,
            )
            leader_pairs = index.join(leaders, _INDEX_KEY_COLUMNS).select(
                F.col("node").alias("source"), "target"
            )
            links = materialize(
                self._matching(leader_pairs, signature_sets), "links", folder
            )
            unconnected_pairs = self._unconnected_pairs(
                materialize(_with_component(index, links), "grouped", folder)
            )
            members = _with_component(
                fingerprints.drop("signatures"),
                links.union(self._matching(unconnected_pairs, signature_sets)),
            )

            classes = members.groupBy("component").agg(
                F.min("key").alias("class_id"), F.count("*").alias("class_size")
            )
            with_classes = members.join(
                materialize(classes, "classes", folder), "component"
            )
            return materialize(
                with_classes.select(F.col("key").alias(key), "class_id", "class_size"),
                "spot-classes",
            )

    def _index(self, signature_sets: DataFrame, folder: Folder) -> DataFrame:
        """Build an inverted index per length partition of each set's rarest signatures, omitting unshared ones.

        This is prefix filtering: two sets cannot meet the threshold unless their prefixes (the rarest `1 - threshold`
        fraction, plus one) overlap. `reach` counts a set's signatures from the indexed one onward, which is an upper
        bound on the overlap if that is the rarest shared signature.
        """
        length = F.size("signatures").alias("length")
        partition = self.length_partition(F.col("signatures"))
        postings = signature_sets.select(
            "node",
            length,
            partition.alias("partition"),
            F.explode("signatures").alias("signature"),
        )
        frequencies = materialize(
            postings.groupBy("signature").count(), "frequencies", folder
        )
        by_frequency = F.sort_array(F.collect_list(F.struct("count", "signature")))
        prefix_length = (
            F.col("length")
            - F.ceil(F.col("length") * self.threshold - _ROUNDING_TOLERANCE)
            + 1
        )
        prefixes = postings.join(frequencies, "signature").groupBy(
            "node", "length", "partition"
        )
        prefixes = prefixes.agg(
            F.slice(by_frequency, 1, prefix_length.cast("int")).alias("rarest")
        )
        entries = prefixes.select(
            "*", F.posexplode("rarest").alias("position", "entry")
        ).filter("entry.count > 1")
        return entries.selectExpr(
            "node",
            "length",
            "partition",
            "entry.signature",
            "length - position AS reach",
        )

    def _unconnected_pairs(self, index: DataFrame) -> DataFrame:
        """Return candidate pairs of compatible length that share an index key but are in different components.

        Probes are joined to components first, and only then to their sets. The shorter set probes, using only
        signatures from which it could match a set of its own length. Texts that share a template but have too much
        unique content to match therefore produce no pairs (Xiao et al., 2008).
        """
        probe_partitions = F.explode(
            F.array("partition", F.col("partition") + 1)
        ).alias("partition")
        member = F.struct("length", "node", "component", "reach")
        probe_entries = index.filter(
            self._within_reach(F.col("reach"), 2 * F.col("length"))
        )
        probes = probe_entries.select(
            probe_partitions, "signature", member.alias("probe")
        )
        component_hits = probes.join(
            index.select(*_INDEX_KEY_COLUMNS, "component").distinct(),
            _INDEX_KEY_COLUMNS,
        )
        pairs = component_hits.filter(
            F.col("probe.component") != F.col("component")
        ).join(index, [*_INDEX_KEY_COLUMNS, "component"])
        can_match = self._within_reach(
            F.least("reach", "probe.reach"), F.col("length") + F.col("probe.length")
        )
        candidates = pairs.filter((F.col("probe") < member) & can_match)
        return candidates.select(
            F.col("probe.node").alias("source"), F.col("node").alias("target")
        )

    def _matching(self, pairs: DataFrame, signature_sets: DataFrame) -> DataFrame:
        candidates = pairs.filter(F.col("source") != F.col("target")).distinct()
        for side in ("source", "target"):
            candidates = candidates.join(
                signature_sets.withColumnsRenamed(
                    {"node": side, "signatures": f"of_{side}"}
                ),
                side,
            )
        return candidates.filter(
            self.matches(F.col("of_source"), F.col("of_target"))
        ).select("source", "target")

    def _within_reach(self, overlap: Column, total_length: Column) -> Column:
        return (
            overlap
            >= total_length * self.threshold / (1 + self.threshold)
            - _ROUNDING_TOLERANCE
        )

    def _lengths_fit(self, left: Column, right: Column) -> Column:
        return F.least(left, right) / F.greatest(left, right) >= self.threshold

    def _is_anchor(self, word: Column) -> Column:
        return word.isin(*sorted(self.anchors))

    def _spots(self, words: Column, content_words: Column) -> Column:
        """Hash each anchor's chain. An anchor at position `p` after `n` anchors is followed by content word `p - n`."""

        def hash_chain(anchor: Column, start: Column) -> Column:
            offsets = range(
                self.distance - 1, self.distance * self.chain_length, self.distance
            )
            return F.xxhash64(
                anchor, *(F.get(content_words, start + offset) for offset in offsets)
            )

        def hash_chain_or_null(anchor: Column, start: Column) -> Column:
            return F.when(start < F.size(content_words), hash_chain(anchor, start))

        def fall_back_if_empty(signatures: Column) -> Column:
            per_word_signatures = F.transform(
                content_words, lambda word, position: hash_chain(word, position + 1)
            )
            return F.when(F.size(signatures) > 0, signatures).otherwise(
                per_word_signatures
            )

        positions = F.array_compact(
            F.transform(
                words, lambda word, position: F.when(self._is_anchor(word), position)
            )
        )
        anchor_signatures = F.transform(
            positions,
            lambda position, anchor_index: hash_chain_or_null(
                F.get(words, position), position - anchor_index
            ),
        )
        return F.array_append(
            _evaluate_once(F.array_compact(anchor_signatures), fall_back_if_empty),
            hash_chain(F.lit(""), F.lit(0)),
        )


def jaccard(left: Column, right: Column) -> Column:
    """Return the exact Jaccard similarity of two signature sets."""
    total_size = F.size(left) + F.size(right)
    return _evaluate_once(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (total_size - overlap),
    )


def signatures_to_hex(signatures: Column) -> Column:
    """Format a signature set as space-separated hexadecimal numbers."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def _with_component(df: DataFrame, links: DataFrame) -> DataFrame:
    joined = df.join(connected_components(links), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside an array function Spark would recompute it per element."""
    return F.get(F.transform(F.array(value), func), 0)
