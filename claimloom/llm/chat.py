"""Format conversations for training and audit the formatted text."""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    floor,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.llm.batches import SLICE_BYTES, to_valid_utf8
from claimloom.llm.chat_template import (
    ChatTemplate,
    Flattener,
    parse_turns,
    typed_part,
    unescape,
)
from claimloom.llm.frames import Lookup
from claimloom.session import stored

FORMATTED_SCHEMA = """first_turn long, sequence long, is_whole boolean, n_turns long, text string,
    loss_spans array<struct<start: long, end: long>>,
    attachments array<struct<kind: string, uri: string, turn: long, start: long, tokens: long>>,
    attachment_tokens long"""
AUDIT_SCHEMA = """n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,
    n_attachments long, attachment_tokens long"""
ROW_BYTES = 256


def to_text_parts(text: Column | str) -> Column:
    """Wrap plain text in a single-element array of content parts."""
    return array(struct(lit("text").alias("type"), to_valid_utf8(text).alias("text")))


def _map_partitions(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterator[dict]], schema_ddl: str
) -> DataFrame:
    """Stream each partition through ``func``, which yields rows with ``conv_id`` and the columns in ``schema_ddl``."""
    schema = StructType.fromDDL(
        f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {schema_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffer_bytes += ROW_BYTES + len(row.get("text", ""))
            if buffer_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _flatten_to_segments(
    messages: Iterable[dict], template: ChatTemplate, segment_chars: int
) -> Iterator[tuple[Flattener, bool]]:
    """Flatten messages into segments of bounded length, yielding ``(segment, is_last)`` pairs."""
    segment = Flattener(template)
    for message in messages:
        if segment.length >= segment_chars:
            yield segment, False
            segment = Flattener(template)
        segment.add_turn(
            message["turn"],
            message["role"],
            map(typed_part, filter(None, message["parts"] or [])),
        )
    yield segment, True


def _assign_turn_blocks(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Add ``is_long`` and a ``block`` id that splits long conversations by turn number and is null for the rest."""
    keyed = turns.withColumn("key", xxhash64("conv_id"))
    long_conversations = (
        keyed.groupBy("key")
        .agg((count("*") > segment_turns).alias("is_long"))
        .where("is_long")
    )
    flagged = (
        Lookup.of(stored(long_conversations))
        .join_to(keyed, "key", "left", ["turn"])
        .drop("key")
    )
    return flagged.withColumn(
        "block", when(col("is_long"), floor(col("turn") / segment_turns))
    )


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 1024,
    segment_chars: int = 1 << 20,
) -> DataFrame:
    """Flatten rows of ``conv_id``, ``turn``, ``role`` and ``parts`` into training text.

    A part is a struct with a ``type`` and, where applicable, ``text``, ``uri``, ``width``, ``height``,
    ``seconds`` and ``pages``. Each output row has the ``text``, the ``loss_spans`` covering the text of
    ``template.learned_role``, and the ``attachments`` in placeholder order with their token counts. Offsets
    are in code points.

    A conversation normally produces one row, flagged ``is_whole``. One with more than ``segment_turns`` turns is
    split at multiples of that number to distribute it across tasks, and any conversation is split once a segment
    reaches ``segment_chars``. Splits fall on turn boundaries. Sort by ``first_turn`` (nulls last) and
    ``sequence`` to restore segment order.

    Null turn numbers sort last. Ties are broken by role and parts, and duplicate rows are kept. A null role,
    text or parts array is treated as empty, null parts are skipped, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces no rows.
    """

    def format_rows(rows: Iterable[dict]) -> Iterator[dict]:
        for (conv_id, is_long, _), block in groupby(
            rows, itemgetter("conv_id", "is_long", "block")
        ):
            for sequence, (segment, is_last) in enumerate(
                _flatten_to_segments(block, template, segment_chars)
            ):
                yield {
                    "conv_id": conv_id,
                    "first_turn": segment.turns[0],
                    "sequence": sequence,
                    "is_whole": is_last and not sequence and not is_long,
                    "n_turns": len(segment.turns),
                    "text": "".join(segment.pieces),
                    "loss_spans": segment.loss_spans,
                    "attachments": segment.attachments,
                    "attachment_tokens": sum(
                        attachment["tokens"] for attachment in segment.attachments
                    ),
                }

    turns = messages.select(
        "conv_id",
        col("turn").cast("long"),
        to_valid_utf8("role").alias("role"),
        "parts",
    )
    blocks = _assign_turn_blocks(turns, segment_turns).repartition("conv_id", "block")
    sort_cols = [
        "conv_id",
        asc_nulls_last("block"),
        asc_nulls_last("turn"),
        "role",
        "parts",
    ]
    return _map_partitions(
        blocks.sortWithinPartitions(*sort_cols), format_rows, FORMATTED_SCHEMA
    )


def audit_formatted(formatted: DataFrame) -> DataFrame:
    """Parse each formatted conversation and compute counts and checksums to reconcile against its source.

    ``turns_sha256`` hashes the role and content of each turn, each followed by a newline. ``loss_sha256`` and
    ``loss_chars`` cover all text under the loss mask, unescaped. Unsplit conversations need no shuffle. Hashing
    is sequential, so the segments of a split conversation are streamed through a single task, one at a time.
    """

    def audit_rows(rows: Iterable[dict]) -> Iterator[dict]:
        for conv_id, segments in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            counts = Counter()
            for segment in segments:
                text = segment["text"]
                turns = parse_turns(text)
                loss_text = "".join(
                    unescape(text[span["start"] : span["end"]])
                    for span in segment["loss_spans"]
                )
                turns_hash.update(
                    "".join(f"{role}\n{content}\n" for role, content in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                counts["n_turns"] += len(turns)
                counts["loss_chars"] += len(loss_text)
                counts["formatted_chars"] += len(text)
                counts["n_attachments"] += len(segment["attachments"])
                counts["attachment_tokens"] += segment["attachment_tokens"]
            yield dict(
                conv_id=conv_id,
                turns_sha256=turns_hash.hexdigest(),
                loss_sha256=loss_hash.hexdigest(),
                **counts,
            )

    sort_cols = ["conv_id", asc_nulls_last("first_turn"), "sequence"]
    segmented = (
        formatted.where(~col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions(*sort_cols)
    )
    return _map_partitions(formatted.where("is_whole"), audit_rows, AUDIT_SCHEMA).union(
        _map_partitions(segmented, audit_rows, AUDIT_SCHEMA)
    )
