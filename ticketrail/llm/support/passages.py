"""Split very long texts into overlapping passages, so working memory scales with passage size, not text length.

Texts are split at word boundaries and no word is dropped. An operator that requests an overlap matching its context
window gets exactly the same result as on the full text. A single very long word is still held in memory whole.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from ticketrail.llm.support.words import Words, find_word_boundary

PASSAGE_CHARS = 1 << 18


@dataclass(frozen=True)
class PassageBatch:
    """Complete `texts`, or one passage of a long text starting at `first_word`. `rows` holds their input indices."""

    rows: np.ndarray
    texts: list[str]
    first_word: int = 0
    is_last: bool = True


def iter_passages(
    texts: Sequence[str], overlap: int = 0, stride: int = 1
) -> Iterator[PassageBatch]:
    """Yield all texts of up to `PASSAGE_CHARS` characters as one batch, then the passages of each longer text in order.

    Each passage starts at a multiple of `stride` words, repeats the last `overlap` words of the previous passage, and
    adds at least one new word.
    """
    is_long = np.array([len(text) > PASSAGE_CHARS for text in texts], bool)
    short_rows = np.flatnonzero(~is_long)
    if len(short_rows) or not texts:
        yield PassageBatch(short_rows, [texts[row] for row in short_rows.tolist()])
    for row in np.flatnonzero(is_long):
        yield from _split_long_text(np.array([row]), texts[row], overlap, stride)


def _split_long_text(
    rows: np.ndarray, text: str, overlap: int, stride: int
) -> Iterator[PassageBatch]:
    first_word, remainder, start = 0, "", 0
    while (stop := find_word_boundary(text, start + PASSAGE_CHARS)) < len(text):
        words = Words.of([remainder + text[start:stop]])
        # Hold back one extra word so that the last passage adds a new word even if only whitespace follows.
        num_consumed = max(len(words) - overlap - 1, 0) // stride * stride
        if num_consumed:
            yield PassageBatch(
                rows,
                [words.spell(0, num_consumed + overlap)],
                first_word,
                is_last=False,
            )
        first_word = first_word + num_consumed
        remainder = words.spell(num_consumed, len(words))
        start = stop
    yield PassageBatch(rows, [remainder + text[start:]], first_word)
