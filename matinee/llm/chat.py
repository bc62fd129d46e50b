"""Format conversations for fine-tuning: a state machine validates the role order, and a template renders the text.

Turns are range-partitioned, so one conversation may span many partitions. A task cannot know the
conversation's state at the start of its partition, so it runs the state machine from every possible
state. One summary row per partition is then used to resolve the actual start states.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    max_by,
    min_by,
    regexp_replace,
    spark_partition_id,
    struct,
    url_encode,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from matinee.llm.storage import low_disk_usage
from matinee.llm.text import sanitise_text, rebatch_by_bytes
from matinee.storage.scratch import materialize

START, INVALID = "start", "invalid"

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "final_state": pa.string(),
    }
)
_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """The valid role order and the text format of a conversation.

    ``transitions`` maps a state and the next turn's role to the next state. The state machine begins in
    ``START``, and an unlisted role moves it permanently to ``INVALID``. A conversation is complete
    if it ends in one of the ``accepting`` states. A turn is rendered as ``header``, with the role
    substituted for ``{role}``, then its text, then ``footer``. The loss mask covers the text of
    ``trained_roles``, and their footers too if ``train_footer`` is set. ``controls`` lists the control
    strings, which must not appear unescaped in a turn's text.
    """

    transitions: Mapping[str, Mapping[str, str]]
    accepting: tuple[str, ...]
    header: str
    footer: str
    controls: tuple[str, ...]
    trained_roles: tuple[str, ...] = ("assistant",)
    train_footer: bool = False

    def __post_init__(self) -> None:
        target_states = {
            state
            for state_by_role in self.transitions.values()
            for state in state_by_role.values()
        }
        if missing := {START, *target_states, *self.accepting} - set(self.transitions):
            raise ValueError(
                f"These states have no entry in the transitions: {sorted(missing)}"
            )
        if self.header.count("{role}") != 1 or self.header.endswith("{role}"):
            raise ValueError(
                "The header must hold {role} once, with something after it."
            )
        if not self.controls or any(
            len(control) < 2 or "\\" in control for control in self.controls
        ):
            raise ValueError(
                "There must be control strings, each of two characters or more and without a backslash."
            )

    @property
    def states(self) -> list[str]:
        """All states, with ``INVALID`` last."""
        return [*self.transitions, INVALID]

    def step(self, state: str, role: str) -> str:
        """Return the next state after a turn with the given role."""
        return self.transitions.get(state, {}).get(role, INVALID)

    def escape(self, text: Column) -> Column:
        """Escape each control string by inserting a backslash after its first character.

        An already escaped control string gets an additional backslash, which makes escaping reversible.
        All other text, including backslashes, is unchanged.
        """
        return regexp_replace(text, self._breaks(""), r"\\")

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` and return the original text."""
        return re.sub(self._breaks(r"\\"), "", text) if "\\" in text else text

    def read_turn(self, formatted: str) -> tuple[str, str]:
        """Parse one formatted turn into its role and text."""
        prefix, suffix = self.header.split("{role}")
        role, separator, text = (
            formatted.removeprefix(prefix).removesuffix(self.footer).partition(suffix)
        )
        has_delimiters = (
            separator
            and formatted.startswith(prefix)
            and formatted.endswith(self.footer)
        )
        if not has_delimiters or any(control in text for control in self.controls):
            raise ValueError(f"This is not one formatted turn: {formatted[:80]!r}")
        return unquote_plus(role), self.unescape(text)

    def _breaks(self, marker: str) -> str:
        """Build a regex matching ``marker`` after the first character of a possibly escaped control string."""
        return "|".join(
            rf"(?<={re.escape(token[0])}){marker}(?=\\*{re.escape(token[1:])})"
            for token in self.controls
        )


CHATML = ChatTemplate(
    transitions={
        START: {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "observed"},
        "observed": {"tool": "observed", "assistant": "answered"},
    },
    accepting=("answered",),
    header="<|im_start|>{role}\n",
    footer="<|im_end|>\n",
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Explode each row of ``conv_id``, ``turn``, ``role`` and ``text`` into three segments: header, text and footer.

    A segment has ``conv_id``, its turn's zero-based ``position``, ``role``, the ``state`` after the turn,
    its ``part`` (0 to 2), its ``text`` and a ``loss`` mask flag. A conversation's training text is
    the concatenation of its segments, ordered by position and part.

    No turns are dropped: the state is ``INVALID`` from the first out-of-order turn onward. Turns are
    ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are kept. A null
    role or text is treated as empty, roles are URL-encoded in the header, and rows with a null
    ``conv_id`` form one conversation.
    """
    sort_keys = ["conv_id", asc_nulls_last("turn"), "role", "text"]
    sorted_df = (
        turns.select(col("conv_id").cast("bigint"), "turn", "role", "text")
        .withColumns({"role": sanitise_text("role"), "text": sanitise_text("text")})
        # Duplicate rows are interchangeable, so the source partition ID can be used as a salt to reduce skew.
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("conv_id", "role", "text", spark_partition_id().alias("stretch"))
    )
    states_schema = f"{sorted_df.schema.toDDL()}, line bigint, position bigint, states array<string>"
    with low_disk_usage(turns.sparkSession):
        states_df = materialize(
            sorted_df.mapInArrow(
                partial(_run_state_machine, template=template), states_schema
            )
        )

    is_continued = (col("stretch") == col("taker")) & (col("line") == col("position"))
    start_state_idx = coalesce("entry", lit(template.states.index(START)))
    return states_df.join(
        broadcast(_compute_partition_start_states(states_df, template)),
        is_continued,
        "left",
    ).select(
        "conv_id",
        (col("position") + zeroifnull("earlier_turns")).alias("position"),
        "role",
        get("states", start_state_idx).alias("state"),
        inline(_build_turn_segments(template)),
    )


def validate_conversations(
    segments: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Return each conversation's first invalid position (``first_fault``), if any, and whether it is ``complete``."""
    return segments.groupBy("conv_id").agg(
        F.min(when(col("state") == INVALID, col("position"))).alias("first_fault"),
        max_by("state", "position").isin(*template.accepting).alias("complete"),
    )


def parse_and_digest_conversations(
    segments: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Parse formatted conversations and compute digests to verify that no content was lost or injected.

    Returns one row per ``conv_id`` with ``n_turns``; ``turns_sha256`` of each turn's role and text, each
    followed by a newline; ``loss_chars`` and ``loss_sha256`` of the unescaped text included in the loss;
    ``formatted_chars``; and ``final_state``. Partial SHA-256 digests cannot be merged, so each conversation
    is processed by a single task, which streams it with one turn in memory at a time.
    """
    return (
        segments.select("conv_id", "position", "part", "state", "text", "loss")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "position", "part")
        .mapInArrow(
            partial(_digest_conversations, template=template),
            from_arrow_schema(_DIGEST_SCHEMA),
        )
    )


def _build_turn_segments(template: ChatTemplate) -> Column:
    prefix, suffix = template.header.split("{role}")
    is_trained_role = col("role").isin(*template.trained_roles)
    parts = [
        (concat(lit(prefix), url_encode("role"), lit(suffix)), lit(False)),
        (template.escape(col("text")), is_trained_role),
        (lit(template.footer), is_trained_role & lit(template.train_footer)),
    ]
    return array(
        *(
            struct(lit(part).alias("part"), text.alias("text"), loss.alias("loss"))
            for part, (text, loss) in enumerate(parts)
        )
    )


def _run_state_machine(
    batches: Iterable[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    """Number the turns within the partition and their conversation, and run the state machine from every state."""

    @cache
    def advance_states(states: tuple[str, ...], role: str) -> tuple[str, ...]:
        return tuple(template.step(state, role) for state in states)

    all_states = tuple(template.states)
    row_offset, position, current_conv_id, states = 0, 0, None, all_states
    for batch in batches:
        positions, states_by_turn = [], []
        for conv_id, role in zip(
            batch["conv_id"].to_pylist(), batch["role"].to_pylist()
        ):
            if conv_id != current_conv_id:
                position, current_conv_id, states = 0, conv_id, all_states
            states = advance_states(states, role)
            positions.append(position)
            states_by_turn.append(states)
            position += 1
        yield (
            batch.append_column(
                "line", pa.array(range(row_offset, row_offset + len(batch)), pa.int64())
            )
            .append_column("position", pa.array(positions, pa.int64()))
            .append_column("states", pa.array(states_by_turn, pa.list_(pa.string())))
        )
        row_offset += len(batch)


def _compute_partition_start_states(
    states_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Return one row per partition that continues a conversation, with its start state and preceding turn count."""
    boundaries_df = states_df.groupBy("stretch").agg(
        min_by("conv_id", "line").alias("first"),
        max_by(struct("conv_id", "position", "states"), "line").alias("last"),
    )
    start_state_idx = template.states.index(START)
    continuations = []
    conv_id = None
    state_idx = start_state_idx
    turn_count = 0
    for partition_id, first_conv_id, last_turn in sorted(boundaries_df.collect()):
        if first_conv_id == conv_id:
            continuations.append(
                {"taker": partition_id, "entry": state_idx, "earlier_turns": turn_count}
            )
        if last_turn.conv_id != conv_id:
            conv_id = last_turn.conv_id
            state_idx = start_state_idx
            turn_count = 0
        state_idx = template.states.index(last_turn.states[state_idx])
        turn_count = turn_count + last_turn.position + 1
    schema = pa.schema(
        {"taker": pa.int32(), "entry": pa.int32(), "earlier_turns": pa.int64()}
    )
    return states_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(continuations, schema)
    )


def _digest_conversations(
    batches: Iterable[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    segments = (
        segment
        for batch in rebatch_by_bytes(batches, "text")
        for segment in batch.to_pylist()
    )
    digests = (
        _digest_conversation(*conversation, template)
        for conversation in groupby(segments, itemgetter("conv_id"))
    )
    while digest_batch := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(digest_batch, _DIGEST_SCHEMA)


def _digest_conversation(
    conv_id: int | None, segments: Iterable[dict], template: ChatTemplate
) -> dict:
    digest = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for _, parts in groupby(segments, itemgetter("position")):
        parts = list(parts)
        formatted = "".join(part["text"] for part in parts)
        loss_text = "".join(
            template.unescape(part["text"]) for part in parts if part["loss"]
        )
        role, text = template.read_turn(formatted)
        turns_hash.update(f"{role}\n{text}\n".encode())
        loss_hash.update(loss_text.encode())
        digest["n_turns"] += 1
        digest["loss_chars"] += len(loss_text)
        digest["formatted_chars"] += len(formatted)
        digest["final_state"] = parts[-1]["state"]
    return digest | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
