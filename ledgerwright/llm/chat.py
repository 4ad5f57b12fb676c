"""Format conversations for fine-tuning, using a template's state machine to validate turns and emit segments.

Conversations are split into chunks by turn number (the ``part`` column) so that very long ones are spread across
tasks. The result matches a sequential run from the first turn: each chunk is first reduced to a mapping from start
state to end state, and composing these mappings gives each chunk's actual start state.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ledgerwright.llm.chat_template import (
    INSTRUCTION_TEMPLATE,
    START_STATE,
    ChatTemplate,
)
from ledgerwright.llm.tasks import map_rows
from ledgerwright.operators.joins import broadcast_if_small
from ledgerwright.sources.workspace import materialize

TURNS_PER_CHUNK = 1024

FORMATTED_SCHEMA = (
    "conv_id long, position long, whole boolean, violations array<struct<position: long, problem: string>>, "
    "segments array<struct<text: string, loss: boolean, control: boolean>>"
)
DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "n_violations long"
)

_LAST_CHUNK = 2**63 - 1


def _chunk_start_states(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute the start state, start position and last-chunk flag for each chunk of a multi-chunk conversation."""

    def summarize_chunks(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, chunk_id), runs in groupby(rows, itemgetter("conv_id", "part")):
            end_states, count = list(template.transitions), 0
            for run in runs:
                count += run["times"]
                for _ in range(run["times"]):
                    prev_states, end_states = end_states, [
                        template.step(state, run["role"])[0] for state in end_states
                    ]
                    if end_states == prev_states:
                        break
            yield {
                "conv_id": conv_id,
                "part": chunk_id,
                "exits": end_states,
                "count": count,
            }

    def propagate_states(summaries: Iterator[dict]) -> Iterator[dict]:
        for conv_id, chunks in groupby(summaries, itemgetter("conv_id")):
            state, position = START_STATE, 0
            for chunk, next_chunk in pairwise(chain(chunks, [None])):
                yield {
                    "id": conv_id,
                    "number": chunk["part"],
                    "state": state,
                    "start": position,
                    "last": not next_chunk,
                }
                state = chunk["exits"][list(template.transitions).index(state)]
                position = position + chunk["count"]

    multi_chunk_ids = (
        turns.groupBy(col("conv_id").alias("id"))
        .agg(expr("min(part) < max(part) AS cut"))
        .where("cut")
    )
    multi_chunk_ids = broadcast_if_small(
        materialize(multi_chunk_ids, "long-conversations")
    )
    runs = (
        turns.join(multi_chunk_ids, expr("conv_id <=> id"), "left_semi")
        .groupBy("conv_id", "part", "turn", "role")
        .agg(expr("count(*) AS times"))
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", "turn", "role")
    )
    summaries = map_rows(
        runs,
        summarize_chunks,
        "conv_id long, part long, exits array<string>, count long",
    )
    ordered = summaries.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return materialize(
        map_rows(
            ordered,
            propagate_states,
            "id long, number long, state string, start long, last boolean",
        ),
        "parts",
    )


def _format_chunk(
    turns: Iterable[dict], template: ChatTemplate, part_turns: int
) -> Iterator[dict]:
    """Format one chunk. Each turn carries the chunk's start state and position; null means the conversation's start."""
    state = position = None
    for batch, next_batch in pairwise(chain(batched(turns, part_turns), [None])):
        if state is None:
            state = batch[0]["state"] or START_STATE
            position = batch[0]["start"] or 0
        segments, violations = [], []
        for turn_position, turn in enumerate(batch, position):
            state, violation = template.step(state, turn["role"])
            segments += template.segments(turn["role"], turn["text"])
            if violation:
                violations.append((turn_position, violation))
        is_end = not next_batch and batch[0]["last"] is not False
        if is_end and state not in template.final_states:
            violations.append((position + len(batch), "ends early"))
        yield {
            "position": position,
            "whole": is_end and position == 0,
            "violations": violations,
            "segments": segments,
        }
        position += len(batch)


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    part_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into the ``segments`` of each conversation.

    Concatenating the segment texts in order gives the formatted conversation. Each output row holds at most
    ``part_turns`` turns starting at the zero-based ``position``, and ``whole`` flags rows that hold an entire
    conversation. Invalid turns are not dropped: ``violations`` records each turn that is ``out of order`` or has an
    ``unknown role``, and the position at which a conversation ``ends early``.

    Null roles and texts are treated as empty, null turn numbers sort last, and rows with a null ``conv_id`` form one
    conversation. Rows that share a turn number, including exact duplicates, are all kept and ordered by role and text.
    """
    turns = conversations.selectExpr(
        "bigint(conv_id)",
        f"coalesce(bigint(turn) div {part_turns}, {_LAST_CHUNK}) AS part",
        "turn",
        "coalesce(make_valid_utf8(role), '') AS role",
        "coalesce(make_valid_utf8(text), '') AS text",
    )

    def format_chunks(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, _), chunk in groupby(rows, itemgetter("conv_id", "part")):
            yield from (
                {"conv_id": conv_id} | row
                for row in _format_chunk(chunk, template, part_turns)
            )

    start_states = broadcast_if_small(_chunk_start_states(turns, template))
    ordered = (
        turns.join(start_states, expr("conv_id <=> id AND part = number"), "left")
        .drop("id", "number")
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", "turn", "role", "text")
    )
    return map_rows(
        ordered,
        format_chunks,
        FORMATTED_SCHEMA,
        lambda row: sum(len(s.text) for s in row["segments"]),
    )


def _digest_conversation(chunks: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_violations = 0
    for chunk in chunks:
        formatted = "".join(segment["text"] for segment in chunk["segments"])
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = template.unescape(
            "".join(segment["text"] for segment in chunk["segments"] if segment["loss"])
        )
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
        n_violations += len(chunk["violations"])
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "n_violations": n_violations,
    }


def parse_and_digest_chats(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse and hash each formatted conversation to verify that nothing was lost or injected.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a newline. ``loss_sha256`` hashes
    the unescaped text included in the loss. Only multi-chunk conversations are shuffled: SHA-256 must be computed
    sequentially, so each one streams through a single task, one chunk at a time.
    """

    def digest_conversations(chunks: Iterator[dict]) -> Iterator[dict]:
        for conv_id, conversation in groupby(chunks, itemgetter("conv_id")):
            yield {"conv_id": conv_id} | _digest_conversation(conversation, template)

    sorted_chunks = (
        formatted.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
    )
    single_chunk, multi_chunk = (
        map_rows(df, digest_conversations, DIGEST_SCHEMA)
        for df in (formatted.where("whole"), sorted_chunks)
    )
    return single_chunk.union(multi_chunk)
