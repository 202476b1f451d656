"""Chat conversations as training text with a loss mask.

The template marks turns with three control strings that the tokenizer knows as
tokens of their own:

    <|role|>assistant<|text|>Hello.<|end|>

Control strings inside a role or text are escaped with a backslash after the
``<``, which :func:`unescape` takes out again; all other text stays as it is.

A conversation is rendered whole and encoded once, with the offsets of its
tokens. The spans of the turns to learn from (the assistant's) and the tokens are
both sorted by position, so a binary search per span finds its tokens. Control
tokens never join their neighbours, so the tokens found cover exactly the span.

A conversation longer than ``SEGMENT_CHARS`` continues in further segments,
always cut between turns, so memory stays bounded. Turns are dealt out by ranges, so
several tasks share a very long conversation. A null role or text is empty.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

from punchcard.llm.batches import record_batch, text_slices, with_computed
from punchcard.llm.numbering import ROW_BITS, range_keys

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
SEGMENT_CHARS = 1_000_000
BATCH_CHARS = 500_000
DIGESTS_PER_BATCH = 10_000

TURN = re.compile(re.escape(ROLE) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)
CONTROL = re.compile(r"<(\\*\|)")
ESCAPED = re.compile(r"<\\(\\*\|)")

FORMATTED = ["conv_id", "segment", "text", "token_ids", "learned_starts", "learned_ends"]
FORMATTED_SCHEMA = (
    "conv_id long, segment long, text string, token_ids array<int>, "
    "learned_starts array<long>, learned_ends array<long>"
)


def escape(text: str) -> str:
    """Text in which no control string can occur."""
    return CONTROL.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of (role, text) turns and the spans to learn from."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{ROLE}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def chat_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer with the control strings added and offsets that include spaces."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([AddedToken(t, special=True) for t in (ROLE, TEXT, END)])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def learned_tokens(
    offsets: list[tuple[int, int]], spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """For each span its first token and the one after its last."""
    starts = [start for start, _ in offsets]
    return [(bisect_left(starts, a), bisect_left(starts, b)) for a, b in spans]


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Render and encode conversations (``conv_id``, ``turn``, ``role``, ``text``).

    One row per segment of a conversation: ``text``, ``token_ids``, and the loss
    mask as token ranges ``learned_starts`` to ``learned_ends`` (exclusive). Rows
    of a conversation are taken by turn, a null turn first; rows with the same
    turn by role and text, repeated ones included. Rows without ``conv_id`` belong
    to no conversation and are left out. Segments of one conversation have ascending
    numbers, with gaps, and may stand in several partitions.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = turns.sparkSession.sparkContext.broadcast(file.read())
    told = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    order = ["conv_id", "turn", "role", "text"]
    ordered = (
        told.repartitionByRange(*range_keys(told, order))
        .sortWithinPartitions(*order)
        .select("conv_id", "role", "text")
    )
    types = [
        pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32()), *[pa.list_(pa.int64())] * 2,
    ]

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, list]]:
        segment = TaskContext.get().partitionId() << ROW_BITS
        conversation, held, size = None, [], 0
        for part in (part for batch in batches for part in text_slices(batch, 2)):
            for conv, role, text in zip(*map(pa.Array.to_pylist, part.columns), strict=True):
                if held and (conv != conversation or size > SEGMENT_CHARS):
                    yield conversation, segment, held
                    segment, held, size = segment + 1, [], 0
                conversation = conv
                held.append((role, text))
                size += len(text)
        if held:
            yield conversation, segment, held

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = chat_tokenizer(definition.value)

        def rows(waiting: list[tuple]) -> pa.RecordBatch:
            encoded = chat.encode_batch([text for _, _, text, _ in waiting], add_special_tokens=False)
            out = []
            for (conv, segment, text, spans), tokens in zip(waiting, encoded, strict=True):
                learned = learned_tokens(tokens.offsets, spans)
                out.append(
                    (conv, segment, text, tokens.ids, [a for a, _ in learned], [b for _, b in learned])
                )
            return record_batch(out, FORMATTED, types)

        waiting, size = [], 0
        for conv, segment, held in segments(batches):
            waiting.append((conv, segment, *render(held)))
            size += len(waiting[-1][2])
            if size > BATCH_CHARS:
                yield rows(waiting)
                waiting, size = [], 0
        yield rows(waiting)

    return ordered.mapInArrow(encode, FORMATTED_SCHEMA)


def read_back(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """What formatted conversations say, digested per conversation.

    ``n_turns`` and ``turns_sha256`` (role, newline, text, newline per turn) come
    from the text; ``loss_chars`` and ``loss_sha256`` from the tokens under the
    loss mask, decoded and unescaped; ``formatted_chars`` is the text's length.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = formatted.sparkSession.sparkContext.broadcast(file.read())

    def reader() -> Callable[..., tuple[list, ...]]:
        chat = chat_tokenizer(definition.value)

        def answers(ids: list[int], starts: list[int], ends: list[int]) -> str:
            spans = [ids[a:b] for a, b in zip(starts, ends, strict=True)]
            return "".join(map(unescape, chat.decode_batch(spans, skip_special_tokens=False)))

        def read(texts: list[str], *tokens: list) -> tuple[list, ...]:
            turns = [TURN.findall(text) for text in texts]
            said = ["".join(f"{unescape(r)}\n{unescape(t)}\n" for r, t in found) for found in turns]
            return [len(found) for found in turns], said, list(map(answers, *tokens))

        return read

    pieces = with_computed(
        formatted.withColumn("chars", F.length("text")),
        "text",
        [("n_turns", "long"), ("said", "string"), ("learned", "string")],
        reader,
        keep=["conv_id", "segment", "chars"],
        also=["token_ids", "learned_starts", "learned_ends"],
    )
    names = [
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars",
    ]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for part in text_slices(batch, 3)
            for row in zip(*map(pa.Array.to_pylist, part.columns), strict=True)
        )
        out = []
        for conversation, parts in groupby(rows, itemgetter(0)):
            n_turns, loss_chars, chars = 0, 0, 0
            all_said, all_learned = hashlib.sha256(), hashlib.sha256()
            for _, length, turns, said, learned in parts:
                n_turns, loss_chars, chars = n_turns + turns, loss_chars + len(learned), chars + length
                all_said.update(said.encode())
                all_learned.update(learned.encode())
            digests = all_said.hexdigest(), all_learned.hexdigest()
            out.append((conversation, n_turns, digests[0], loss_chars, digests[1], chars))
            if len(out) == DIGESTS_PER_BATCH:
                yield record_batch(out, names, types)
                out = []
        yield record_batch(out, names, types)

    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long"
    )
    return (
        pieces.repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .select("conv_id", "chars", "n_turns", "said", "learned")
        .mapInArrow(digest, schema)
    )
