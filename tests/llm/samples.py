"""Sample texts and DataFrames for the corpus tests. All text is synthetic, built from syllables of made-up languages."""

import random
from collections.abc import Sequence

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka ko ki na no mi ta to ra ru sa shi".split(),
    "bb": "berg ung sch ein lich keit ver en er ch ü ß".split(),
    "cc": "eau oi é ment tion on an que ê ai ou le".split(),
}
COMMON_WORDS = "the of and to in a is".split()

# Column names that the operators use internally, plus names that require quoting.
CLASHING_COLUMN_NAMES = (
    "row key label labels size count node block bucket group order tie place task rank part ticket draw address"
    " component own text_key signatures id digest original capture _ __ a.b"
).split() + ["two words"]


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate a text of `num_words` words, about a quarter of them sampled from `COMMON_WORDS`."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 3)))

    return " ".join(
        rng.choice(COMMON_WORDS) if rng.random() < 0.25 else generate_word()
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words with new, unique words."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    """Split text into words with a slow reference implementation of the operators' tokenizer."""
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return create_documents_df(spark, list(enumerate(texts)))


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, coalesced to two partitions."""
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add a literal column for each of `CLASHING_COLUMN_NAMES`, with the column name as its value."""
    return rows.select(
        "*", *(F.lit(name).alias(name) for name in CLASHING_COLUMN_NAMES)
    )


def assert_clashing_columns_preserved(rows: DataFrame) -> None:
    """Assert that the columns added by `with_clashing_columns` are present and unchanged."""
    assert set(
        map(
            tuple,
            rows.select(*(f"`{name}`" for name in CLASHING_COLUMN_NAMES)).collect(),
        )
    ) == {tuple(CLASHING_COLUMN_NAMES)}


LONG_TEXT = generate_text(999, 220_000)

# Nulls in both columns, texts without words, a duplicate row, a duplicate ID, a very long word and a very long text.
EDGE_CASE_ROWS = [
    (None, generate_text(1001, 40)),
    (None, None),
    (1, None),
    (2, ""),
    (3, " \n\t!? "),
    (4, generate_text(1002, 40)),
    (4, generate_text(1002, 40)),
    (4, generate_text(1003, 40)),
    (5, "ka"),
    (6, "ka" * 20_000),
    (7, LONG_TEXT),
    (-(2**63), "Çà et là \U0001f600 \0 漢字"),
]
