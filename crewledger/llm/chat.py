"""Chat formatting with round-trip validation against the template grammar::

    chat = "<s>" turn*
    turn = "[SYS]" text "[/SYS]"                      a system turn
         | "[INST]" text "[/INST]"                    a user turn
         | "[RESP]" text "</s>"                       an assistant turn
         | "[ROLE]" text "[TURN]" text "[/TURN]"      any other role, by name

Text must not contain these control strings, or it could close its own turn and inject another.
They are escaped by inserting a backslash after the first character, which also stops a tokenizer
from matching them. A string that already has backslashes in that position gets one more.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    floor,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

Turn = tuple[str, str]

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[RESP]", "</s>"),
}
CUSTOM_ROLE_MARKERS = ("[ROLE]", "[TURN]", "[/TURN]")
CONTROL_STRINGS = [
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *CUSTOM_ROLE_MARKERS,
]

CONTROL_PATTERN = re.compile("(" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")")
ESCAPABLE_CONTROL_PATTERN = re.compile(
    "|".join(
        rf"{re.escape(string[0])}\\*{re.escape(string[1:])}"
        for string in CONTROL_STRINGS
    )
)

FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "whole": pa.bool_(),
    }
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def escape(text: str) -> str:
    return ESCAPABLE_CONTROL_PATTERN.sub(
        lambda match: match[0][0] + "\\" + match[0][1:], text
    )


def unescape(text: str) -> str:
    return ESCAPABLE_CONTROL_PATTERN.sub(
        lambda match: match[0].replace("\\", "", 1), text
    )


def render(turns: list[Turn]) -> tuple[str, list[dict]]:
    """Apply the chat template without escaping; return the chat and the assistant text spans."""
    segments = [BOS_TOKEN]
    spans = []
    length = len(BOS_TOKEN)
    for role, text in turns:
        prefix, suffix = ROLE_MARKERS.get(
            role,
            (
                CUSTOM_ROLE_MARKERS[0] + role + CUSTOM_ROLE_MARKERS[1],
                CUSTOM_ROLE_MARKERS[2],
            ),
        )
        start = length + len(prefix)
        if role == "assistant":
            spans.append({"start": start, "end": start + len(text)})
        segments += [prefix, text, suffix]
        length = start + len(text) + len(suffix)
    return "".join(segments), spans


def parse(chat: str) -> list[Turn | None]:
    """Parse a rendered chat into turns. On a syntax error, the list ends with None."""
    segments = CONTROL_PATTERN.split(chat)
    if segments[:3] != ["", BOS_TOKEN, ""]:
        return [None]
    # Pair each control string with the text that follows it.
    controls, texts = segments[3::2], segments[4::2]
    role_by_markers = {markers: role for role, markers in ROLE_MARKERS.items()}
    turns, pos = [], 0
    while pos < len(controls):
        if tuple(controls[pos : pos + 3]) == CUSTOM_ROLE_MARKERS:
            role, pos = unescape(texts[pos]), pos + 1
        else:
            role = role_by_markers.get(tuple(controls[pos : pos + 2]))
        if role is None or texts[pos + 1]:
            return [*turns, None]
        turns.append((role, unescape(texts[pos])))
        pos += 2
    return turns


def render_and_verify(turns: list[Turn]) -> tuple[str, list[dict]]:
    """Render turns and verify the round trip. On a mismatch, escape the failing turns and retry.

    A malformed turn corrupts the ones after it, so each turn is checked in isolation.
    """
    chat, spans = render(turns)
    if parse(chat) != turns:
        round_trip_ok = [parse(render([turn])[0]) == [turn] for turn in turns]
        chat, spans = render(
            [
                turn if ok else tuple(map(escape, turn))
                for turn, ok in zip(turns, round_trip_ok)
            ]
        )
        if parse(chat) != turns:
            raise ValueError(
                "Escaping did not make the conversation survive its template."
            )
    return chat, spans


def split_into_parts(
    turns: Iterable[Turn], max_turns: int, max_chars: int
) -> Iterator[list[Turn]]:
    """Group consecutive turns, starting a new part when either limit would be exceeded."""
    part, n_chars = [], 0
    for role, text in turns:
        if part and (len(part) == max_turns or n_chars + len(text) > max_chars):
            yield part
            part, n_chars = [], 0
        part.append((role, text))
        n_chars += len(text)
    yield part


def format_chats(
    turns_df: DataFrame, max_turns: int = 512, max_chars: int = 1 << 20
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training sequences.

    The result has ``conv_id``, ``section``, ``part``, ``text`` and ``loss_spans``, the code-point
    ranges of the assistant text. A typical conversation produces one row with ``whole`` set. A very
    large one is distributed across tasks in sections of ``max_turns`` turn numbers, and split at
    turn boundaries into parts of ``max_chars`` characters. Only its first row has the BOS token, so
    concatenating the rows by section and part gives the same chat regardless of the limits. Span
    offsets are relative to their own row. Turns are never split or dropped, however long.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role and text; duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    Empty input gives an empty DataFrame. Other columns are ignored.
    """

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        buffer, buffered_chars = [], 0
        for key, section_rows in groupby(rows, itemgetter("conv_id", "section")):
            first_row = next(section_rows)
            is_multi_section = first_row["text"] is None
            is_first_section = not is_multi_section or first_row["is_first"]
            turns = map(
                itemgetter("role", "text"),
                chain([] if is_multi_section else [first_row], section_rows),
            )
            parts = chain(split_into_parts(turns, max_turns, max_chars), [None])
            for part_idx, (part, next_part) in enumerate(pairwise(parts)):
                text, spans = render_and_verify(part)
                if part_idx or not is_first_section:
                    text = text.removeprefix(BOS_TOKEN)
                    spans = [
                        {bound: pos - len(BOS_TOKEN) for bound, pos in span.items()}
                        for span in spans
                    ]
                is_whole = not is_multi_section and part_idx == 0 and next_part is None
                buffer.append(
                    dict(
                        zip(
                            FORMATTED_SCHEMA.names,
                            [*key, part_idx, text, spans, is_whole],
                        )
                    )
                )
                buffered_chars += len(text)
                if buffered_chars > max_chars:
                    yield pa.RecordBatch.from_pylist(buffer, FORMATTED_SCHEMA)
                    buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, FORMATTED_SCHEMA)

    section = coalesce(floor(col("turn") / max_turns), lit(2**63 - 1))
    sectioned_turns_df = turns_df.select(
        col("conv_id").cast("long"),
        section.alias("section"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )

    # Each section of a multi-section conversation starts with a sentinel row. Its null text marks
    # the conversation as split, and ``is_first`` flags the first section.
    sections_df = sectioned_turns_df.select("conv_id", "section").distinct()
    multi_section_df = (
        sections_df.groupBy(col("conv_id").alias("id"))
        .agg(count("*").alias("n_sections"), F.min("section").alias("first_section"))
        .where(col("n_sections") > 1)
    )
    sentinels_df = sections_df.join(
        multi_section_df.hint("rebalance"), col("conv_id").eqNullSafe(col("id"))
    ).select(
        "conv_id", "section", (col("section") == col("first_section")).alias("is_first")
    )
    return (
        sectioned_turns_df.unionByName(sentinels_df, allowMissingColumns=True)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
        .mapInArrow(format_partition, from_arrow_schema(FORMATTED_SCHEMA))
    )


def digest_parts(conv_id: int | None, parts: Iterable[dict]) -> dict:
    """Parse and hash one conversation's ordered formatted rows into a ``DIGEST_SCHEMA`` row."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = n_chars = 0
    for part_idx, part in enumerate(parts):
        n_chars += len(part["text"])
        # Only the first row has the BOS token, so prepend it to parse the others.
        for turn in parse(BOS_TOKEN + part["text"] if part_idx else part["text"]):
            if turn is None:
                raise ValueError(
                    f"Conversation {conv_id} does not follow the template."
                )
            turns_hash.update("{}\n{}\n".format(*turn).encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    values = [
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
    ]
    return dict(zip(DIGEST_SCHEMA.names, values))


def digest_chats(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted chats and hash each conversation for auditing against the source data.

    ``turns_sha256`` hashes the role and text of every parsed turn, each followed by a newline.
    ``loss_sha256`` hashes the unescaped text in the loss spans. ``whole`` conversations are hashed
    map-side, so only the text of split conversations is shuffled. SHA-256 is sequential, so a
    single task streams through the parts of each split conversation, one batch at a time.
    """

    @arrow_udf(from_arrow_schema(DIGEST_SCHEMA))
    def digest_if_whole(rows: pa.Array) -> pa.Array:
        digests = [
            digest_parts(row["conv_id"], [row]) if row["whole"] else None
            for row in rows.to_pylist()
        ]
        return pa.array(digests, pa.struct(DIGEST_SCHEMA))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        buffer = []
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            first_part = next(parts)
            buffer.append(
                first_part["digest"]
                or digest_parts(conv_id, chain([first_part], parts))
            )
            if len(buffer) == 10_000:
                yield pa.RecordBatch.from_pylist(buffer, DIGEST_SCHEMA)
                buffer = []
        yield pa.RecordBatch.from_pylist(buffer, DIGEST_SCHEMA)

    null_if_whole = {
        name: when(~col("whole"), col(name)) for name in ("text", "loss_spans")
    }
    return (
        formatted_df.select(*FORMATTED_SCHEMA.names)
        .withColumn("digest", digest_if_whole(struct(*FORMATTED_SCHEMA.names)))
        .withColumns(null_if_whole)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
        .mapInArrow(digest_partition, from_arrow_schema(DIGEST_SCHEMA))
    )


def format_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all conversations and render them as training sequences with loss spans."""
    turns_df = spark.read.parquet(f"{input_dir}/conversations.parquet")

    return format_chats(turns_df)
