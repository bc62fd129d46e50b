"""Partition multiline CSV files on record boundaries, in parallel.

A task cannot know whether its split begins inside a quoted cell, so it evaluates the lines for both
initial quote states. The per-split summaries then determine which state applies. Only the lines of a
record that crosses a split boundary are shuffled; they form a small partition of their own.
"""

import codecs
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, decode, when

FILE, OFFSET = "landed_file", "landed_offset"

_SPLIT_SCHEMA = f"{FILE} string, {OFFSET} bigint"
_NO_LINE, _EVERY_LINE = -1, 2**63 - 1


def align_splits_to_records(
    lines: DataFrame, csv_options: Mapping[str, str], encoding: str
) -> DataFrame:
    """Reassign the offsets in a text scan so that all lines of a record share one offset and one partition.

    ``lines`` has ``value``, ``FILE``, the ``OFFSET`` of its split, and an ``arrival`` number that increases
    monotonically within the split. ``csv_options`` are Spark CSV reader options with lowercase keys.
    """
    boundaries = (
        lines.select(
            FILE, OFFSET, "arrival", *_ends_inside_quotes(csv_options, encoding)
        )
        .mapInArrow(
            _compute_split_transitions,
            f"{_SPLIT_SCHEMA}, entry boolean, exit boolean, first_end bigint, last_end bigint",
        )
        .groupBy(FILE)
        .applyInArrow(
            _resolve_split_boundaries,
            f"{_SPLIT_SCHEMA}, head_piece bigint, head_end bigint, body_end bigint",
        )
    )
    # Safe to broadcast: there is one row per input split, and Spark already holds the list of splits in memory.
    joined = lines.join(broadcast(boundaries), [FILE, OFFSET])
    is_head = col("arrival") <= col("head_end")
    is_tail = col("arrival") > col("body_end")
    cross_split_lines = joined.filter(is_head | is_tail).withColumn(
        OFFSET, when(is_head, col("head_piece")).otherwise(col(OFFSET) + 1)
    )
    return (
        joined.filter(~is_head & ~is_tail)
        .union(cross_split_lines.repartition(FILE, OFFSET))
        .select(lines.columns)
    )


def _ends_inside_quotes(
    csv_options: Mapping[str, str], encoding: str
) -> tuple[Column, Column]:
    """Return whether a line ends inside quotes if it starts outside them (``if_outside``) or inside (``if_inside``).

    As in Spark's reader, a quote opens a cell only at the start of a field, and after the closing
    quote the field continues to the next separator. Lines are matched as bytes, one character per byte.
    """
    is_single_byte = len(bytes(range(256)).decode(encoding, "replace")) == 256
    if not (is_single_byte or codecs.lookup(encoding).name == "utf-8"):
        raise ValueError(
            f"In {encoding}, a part of a character can look like an escape; convert it to UTF-8 first."
        )
    if (
        csv_options.get("unescapedquotehandling", "STOP_AT_DELIMITER").upper()
        != "STOP_AT_DELIMITER"
    ):
        raise ValueError(
            "Records of several lines are only found under Spark's default unescapedQuoteHandling."
        )

    def hex_escape(text: str) -> str:
        return "".join(f"\\x{byte:02x}" for byte in (text or "\0").encode(encoding))

    quote = hex_escape(csv_options.get("quote", '"'))
    escape = hex_escape(csv_options.get("escape", "\\"))
    separator = hex_escape(
        csv_options.get("sep", csv_options.get("delimiter", ",")).replace("\\t", "\t")
    )
    quoted_text = (
        f"(?:[^{quote}{escape}]++|{escape}{quote if escape == quote else '.?+'})*+"
    )
    ignore_leading_whitespace = (
        csv_options.get("ignoreleadingwhitespace", "false").lower() == "true"
    )
    open_quote = f"(?:(?!{separator})[\\x00- ])*+" * ignore_leading_whitespace + quote
    rest_of_field = f"(?:(?!{separator}).)*+{separator}"
    ends_unclosed = f"(?:(?:{open_quote}{quoted_text}{quote}|(?!{open_quote})){rest_of_field})*+{open_quote}{quoted_text}\\z"
    not_comment = (
        f"(?!{hex_escape(csv_options['comment'])})"
        if csv_options.get("comment")
        else ""
    )

    line = decode(col("value").cast("binary"), "ISO-8859-1")
    return (
        line.rlike(f"(?s)\\A{not_comment}{ends_unclosed}").alias("if_outside"),
        line.rlike(
            f"(?s)\\A{quoted_text}(?:\\z|{quote}{rest_of_field}{ends_unclosed})"
        ).alias("if_inside"),
    )


def _compute_split_transitions(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each split and entry quote state, compute the exit state and the first and last lines that end a record."""
    transitions: dict[tuple, dict] = {}
    for batch in filter(len, batches):
        file_indices = batch[FILE].dictionary_encode().indices.to_numpy()
        offsets = batch[OFFSET].to_numpy()
        boundaries = np.flatnonzero(np.diff(file_indices) | np.diff(offsets)) + 1
        for start, stop in zip([0, *boundaries], [*boundaries, len(batch)]):
            lines = batch[start:stop]
            for entry_state in (False, True):
                key = {
                    FILE: lines[FILE][0].as_py(),
                    OFFSET: lines[OFFSET][0].as_py(),
                    "entry": entry_state,
                }
                defaults = {
                    "exit": entry_state,
                    "first_end": _EVERY_LINE,
                    "last_end": _NO_LINE,
                }
                transition = transitions.setdefault(tuple(key.values()), key | defaults)
                in_quotes = _compute_quote_states(lines, transition["exit"])
                record_ends = lines["arrival"].to_numpy()[~in_quotes]
                transition["exit"] = bool(in_quotes[-1])
                transition["first_end"] = int(
                    record_ends.min(initial=transition["first_end"])
                )
                transition["last_end"] = int(
                    record_ends.max(initial=transition["last_end"])
                )
    if transitions:
        yield pa.RecordBatch.from_pylist(list(transitions.values()))


def _compute_quote_states(lines: pa.RecordBatch, entry_state: bool) -> np.ndarray:
    """Return the quote state after each line.

    A line resets the state if its result is the same for both starting states. Each state is the latest
    reset value (or ``entry_state`` if there is none), inverted once for every toggling line since.
    """
    if_outside, if_inside = (
        lines[name].to_numpy(zero_copy_only=False)
        for name in ("if_outside", "if_inside")
    )
    toggle_parity = np.logical_xor.accumulate(if_outside & ~if_inside)
    last_reset = np.maximum.accumulate(
        np.where(if_outside == if_inside, np.arange(len(lines)), -1)
    )
    return (
        np.where(last_reset >= 0, (if_outside ^ toggle_parity)[last_reset], entry_state)
        ^ toggle_parity
    )


def _resolve_split_boundaries(runs: pa.Table) -> pa.Table:
    """Resolve the record boundaries in each split of one file from the state transitions in ``runs``.

    Lines up to ``head_end`` continue an earlier record, whose partition offset is ``head_piece``. The
    following lines, up to ``body_end``, stay in the split's own partition.
    """
    boundaries = {}
    in_quotes = False
    open_record_offset = 0
    for transition in runs.sort_by(OFFSET).to_pylist():
        if transition["entry"] == in_quotes and transition[OFFSET] not in boundaries:
            is_header_only = (
                transition[OFFSET] == 0 and transition["last_end"] == _NO_LINE
            )
            boundaries[transition[OFFSET]] = {
                FILE: transition[FILE],
                OFFSET: transition[OFFSET],
                "head_piece": open_record_offset,
                "head_end": (
                    transition["first_end"] if in_quotes or is_header_only else _NO_LINE
                ),
                "body_end": transition["last_end"],
            }
            if boundaries[transition[OFFSET]]["head_end"] != _EVERY_LINE:
                open_record_offset = transition[OFFSET] + 1
            in_quotes = transition["exit"]
    return pa.Table.from_pylist(list(boundaries.values()))
