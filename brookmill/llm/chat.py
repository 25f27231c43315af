"""Format conversations for training, and compute digests for round-trip validation of the output."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brookmill.functions.columns import integer_divide
from brookmill.llm.chat_parts import parse_parts
from brookmill.llm.chat_template import ChatTemplate, Flattener, parse_turns, unescape

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_SEGMENT_SCHEMA = (
    f"conv_id bigint, block bigint, segment bigint, whole boolean, n_turns bigint, text string, loss_spans {_SPANS_TYPE}, "
    "attachments array<struct<kind: string, uri: string, start: bigint, end: bigint, tokens: bigint>>, "
    "attachment_tokens bigint"
)
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_DIGEST_OR_SEGMENT_SCHEMA = f"conv_id bigint, digest struct<{_DIGEST_SCHEMA}>, block bigint, segment bigint, text string, loss_spans {_SPANS_TYPE}"
_CHARS_PER_BATCH = 4 << 20
_CHARS_PER_ROW = 1 << 10


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = 1024,
    segment_chars: int = 1 << 20,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` as training text.

    Each output row has the ``text``, its ``n_turns``, the ``loss_spans`` that the model is trained on, the
    ``attachments`` in placeholder order, and the ``attachment_tokens`` they expand to. A row usually holds a complete
    conversation and is then flagged ``whole``. To bound task and row size for very long conversations, turns are
    partitioned into blocks of ``block_turns`` turn numbers, and a segment ends once it reaches ``segment_chars``.
    Order a conversation's rows by ``block`` and ``segment`` to reassemble it. Turns are never split.

    Null roles and parts are treated as empty. Null turn numbers sort first, ties are broken by role and then content,
    and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and
    empty input produces empty output.
    """
    block = integer_divide(col("turn"), block_turns).alias("block")
    turn_rows = turns.select(
        "conv_id", block, lit(True).alias("is_turn"), "turn", "role", "parts"
    )
    # A marker row sorts before the turns in block 0 and signals to that task that the conversation has other blocks.
    split_conv_ids = (
        turn_rows.where(~col("block").eqNullSafe(0)).select("conv_id").distinct()
    )
    marker_rows = split_conv_ids.withColumns({"block": lit(0), "is_turn": lit(False)})
    rows = turn_rows.unionByName(marker_rows, allowMissingColumns=True)
    ordered = rows.repartition("conv_id", "block").sortWithinPartitions(
        *turn_rows.columns
    )
    return _map_partitions(
        ordered,
        partial(_build_segments, template=template, segment_chars=segment_chars),
        _SEGMENT_SCHEMA,
    )


def digest_conversations(segments: DataFrame) -> DataFrame:
    """Parse formatted text into digests for comparison with the source. Segments are streamed, not buffered.

    Returns one row per conversation: ``n_turns``, ``turns_sha256`` over each turn's newline-terminated role and text,
    ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans, and ``formatted_chars``. Conversations
    flagged ``whole`` are digested map-side, so only the text of split conversations is shuffled.
    """
    projected = segments.select(
        "conv_id", "block", "segment", "whole", "text", "loss_spans"
    )
    reduced = _map_partitions(
        projected, _digest_single_segment_conversations, _DIGEST_OR_SEGMENT_SCHEMA
    )
    ordered = reduced.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "segment"
    )
    return _map_partitions(
        ordered,
        _digest_multi_segment_conversations,
        f"conv_id bigint, {_DIGEST_SCHEMA}",
    )


def _build_segments(
    rows: Iterable[dict], template: ChatTemplate, segment_chars: int
) -> Iterator[dict]:
    for (conv_id, block), block_rows in groupby(rows, itemgetter("conv_id", "block")):
        first_row = next(block_rows)
        is_only_block = block == 0 and first_row["is_turn"]
        turn = first_row if first_row["is_turn"] else next(block_rows, None)
        segment_index = 0
        while turn:
            flattener = Flattener(template)
            while turn and (flattener.length < segment_chars or not flattener.turns):
                flattener.add_turn(turn["role"] or "", parse_parts(turn["parts"]))
                turn = next(block_rows, None)
            yield {
                "conv_id": conv_id,
                "block": block,
                "segment": segment_index,
                "whole": is_only_block and segment_index == 0 and turn is None,
                "n_turns": flattener.turns,
                "text": flattener.text,
                "loss_spans": flattener.loss_spans,
                "attachments": flattener.attachments,
                "attachment_tokens": sum(
                    attachment.tokens for attachment in flattener.attachments
                ),
            }
            segment_index += 1


def _digest_single_segment_conversations(segments: Iterable[dict]) -> Iterator[dict]:
    for segment in segments:
        yield (
            {"conv_id": segment["conv_id"], "digest": _compute_digest([segment])}
            if segment["whole"]
            else segment
        )


def _digest_multi_segment_conversations(rows: Iterable[dict]) -> Iterator[dict]:
    for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
        first_row = next(conv_rows)
        yield {
            "conv_id": conv_id,
            **(first_row["digest"] or _compute_digest(chain([first_row], conv_rows))),
        }


def _compute_digest(segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for segment in segments:
        counts["formatted_chars"] += len(segment["text"])
        for role, text in parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in segment["loss_spans"]:
            text = unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            counts["loss_chars"] += len(text)
    return {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def _map_partitions(
    rows: DataFrame, transform: Callable[[Iterable[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``transform`` and emit the results in size-bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for result in transform(row for batch in batches for row in batch.to_pylist()):
            buffer.append(result)
            buffer_size += _CHARS_PER_ROW + len(result.get("text", ""))
            if buffer_size >= _CHARS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(process_partition, schema)
