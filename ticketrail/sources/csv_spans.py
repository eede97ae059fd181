"""Find multiline CSV records with a data-parallel state machine, so no single task has to scan a whole file.

A line begins in state 0 (start of a record) or state n (inside the quotes of the n-th string field). Regexes built from
the schema compute each line's transitions (`moves`), which map each start state to an end state. Only lines with an
unpaired quote can change the state, so only those are processed, without their text. Each file split is evaluated from
every possible state, the outcomes are chained across splits, and each split is then re-evaluated from its actual start
state (Mytkowicz, Musuvathi and Schulte, 2014).

Malformed input does not affect other records. A quote in a non-string field never opens a multiline record. If the next
unpaired quote does not validly continue an open record, that record is abandoned and each of its lines is treated as a
separate record.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.sources.folders import Folder
from ticketrail.sources.scratch import materialize

QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'

# End state for a line that cannot continue the open record.
_ERROR_STATE = -1

# Lenient patterns that only identify field boundaries. A matching field may still be malformed.
_TEXT_FIELD_PATTERN = f'(?:"{QUOTED_CONTENT_PATTERN}"|(?!")[^,]*+)'
_NON_TEXT_FIELD_PATTERN = rf'(?>"{QUOTED_CONTENT_PATTERN}"(?=,|\r?\z)|[^,]*+)'

_SPLIT_KEYS = ["file", "split"]


def compute_line_transitions(text: Column, is_text: Sequence[bool]) -> Column:
    """Return a line's state transitions, or null if all its quotes are paired. `is_text` flags the string fields."""
    field_patterns = [
        _TEXT_FIELD_PATTERN if flag else _NON_TEXT_FIELD_PATTERN for flag in is_text
    ]
    text_indices = [index for index, flag in enumerate(is_text) if flag]

    def build_transition(start_index: int) -> Column:
        closing_patterns = [f'{QUOTED_CONTENT_PATTERN}"'] if start_index else []
        ends_record = text.rlike(
            rf"\A{','.join([*closing_patterns, *field_patterns[start_index:]])}\r?\z"
        )
        end_state = (
            F.when(ends_record, 0).otherwise(_ERROR_STATE) if start_index else F.lit(0)
        )
        for state, index in enumerate(text_indices, start=1):
            if index >= start_index:
                opening_pattern = ",".join(
                    [
                        *closing_patterns,
                        *field_patterns[start_index:index],
                        f'"{QUOTED_CONTENT_PATTERN}',
                    ]
                )
                end_state = F.when(
                    text.rlike(rf"\A{opening_pattern}\z"), state
                ).otherwise(end_state)
        return end_state

    has_unpaired_quote = F.replace(text, F.lit('""')).contains('"')
    return F.when(
        has_unpaired_quote,
        F.array(
            build_transition(0),
            *[build_transition(index + 1) for index in text_indices],
        ),
    )


def find_multiline_spans(lines: DataFrame, folder: Folder) -> DataFrame:
    """Return the `first` and `last` line of each multiline record, given `file`, `split`, `line` and `moves`."""
    quote_lines = materialize(
        lines.filter("moves IS NOT NULL").select(*_SPLIT_KEYS, "line", "moves"),
        "quote-lines",
        folder,
    )
    start_state_schema = "file string, split long, state long, opened long"
    outcomes = quote_lines.groupBy(*_SPLIT_KEYS).applyInArrow(
        _compute_split_outcomes, f"{start_state_schema}, last_state long"
    )
    start_states = outcomes.groupBy("file").applyInArrow(
        _resolve_split_start_states, start_state_schema
    )
    cogrouped_splits = quote_lines.groupBy(*_SPLIT_KEYS).cogroup(
        start_states.groupBy(*_SPLIT_KEYS)
    )
    return cogrouped_splits.applyInArrow(
        _extract_split_spans, "file string, first long, last long"
    )


def _steps(split: pa.Table) -> list[tuple[int, list[int]]]:
    """Return a split's (line, transitions) pairs in order, keeping only the first of consecutive reset-only lines."""
    sorted_lines = split.sort_by("line")
    transitions = (
        pc.list_flatten(sorted_lines["moves"]).to_numpy().reshape(len(sorted_lines), -1)
    )
    is_reset = (transitions[:, 0] == 0) & (transitions[:, 1:] == _ERROR_STATE).all(
        axis=1
    )
    keep_mask = ~(is_reset & np.append(False, is_reset[:-1]))
    return list(
        zip(
            sorted_lines["line"].to_numpy()[keep_mask].tolist(),
            transitions[keep_mask].tolist(),
        )
    )


def _run_state_machine(
    steps: list[tuple[int, list[int]]], state: int, start_line: int | None
) -> tuple[int, int | None, list[tuple]]:
    """Apply the transitions and return the final state, the latest record's start line and the completed spans."""
    spans = []
    for line, transitions in steps:
        if state == 0 or transitions[state] == _ERROR_STATE:
            state, start_line = transitions[0], line
        elif (state := transitions[state]) == 0:
            spans.append((start_line, line))
    return state, start_line, spans


def _compute_split_outcomes(split: pa.Table) -> pa.Table:
    steps = _steps(split)
    states = range(len(split["moves"][0]))
    last_states, start_lines, _ = zip(
        *(_run_state_machine(steps, state, None) for state in states)
    )
    key_columns = {name: pa.repeat(split[name][0], len(states)) for name in _SPLIT_KEYS}
    return pa.table(
        {
            **key_columns,
            "state": states,
            "opened": pa.array(start_lines, pa.int64()),
            "last_state": last_states,
        }
    )


def _resolve_split_start_states(outcomes: pa.Table) -> pa.Table:
    """Resolve the start state of each split in a file. The input is a few rows per split, regardless of split size."""
    outcome_lookup = {(row["split"], row["state"]): row for row in outcomes.to_pylist()}
    state, start_line, start_states = 0, 0, []
    for split in sorted({split for split, _ in outcome_lookup}):
        outcome = outcome_lookup[split, state]
        start_states.append(
            {
                "file": outcome["file"],
                "split": split,
                "state": state,
                "opened": start_line,
            }
        )
        state = outcome["last_state"]
        start_line = outcome["opened"] or start_line
    return pa.Table.from_pylist(start_states)


def _extract_split_spans(split: pa.Table, beginning: pa.Table) -> pa.Table:
    *_, spans = _run_state_machine(
        _steps(split), beginning["state"][0].as_py(), beginning["opened"][0].as_py()
    )
    first_lines, last_lines = np.array(spans, np.int64).reshape(-1, 2).T
    return pa.table(
        {
            "file": pa.repeat(split["file"][0], len(spans)),
            "first": first_lines,
            "last": last_lines,
        }
    )
