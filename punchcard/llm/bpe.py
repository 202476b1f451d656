"""Byte-level BPE encoding and decoding of whole texts.

Texts are encoded exactly as the tokenizer file says, special tokens included,
but never as one long string:

- A word boundary (a space after something that is not white space) is always a
  token boundary, so words are encoded on their own and remembered.
- Text that offers no such boundary (a very long word, a number of a million
  digits) is cut in halves, again and again. The leaves are encoded side by side
  and joined as a tree. At each join a window of tokens around the cut is encoded
  anew and grows until its first token is one that the left side has there and
  its last token one that the right side has. From there on outwards nothing can
  change: a token sequence is the encoding of its text if every two neighbours
  are.

A null text is encoded like the empty one, to no tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cached_property
from itertools import chain

import regex
import tiktoken
from pyspark.sql import DataFrame

from punchcard.llm.batches import with_computed

# How byte-level BPE splits a text before merging; white space at the end of a
# run goes to the next word.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_START = re.compile(r"(?<=\S)(?= )")
ODD_SPACE = re.compile(r"\s ")

LEAF_CHARS = 2_000
FIRST_WINDOW = 8
REMEMBERED_WORDS = 100_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBPE:
    """A byte-level BPE vocabulary read from a ``tokenizers`` JSON file."""

    def __init__(self, definition: str) -> None:
        stated = json.loads(definition)
        splitter, vocabulary = stated["pre_tokenizer"], stated["model"]["vocab"]
        if splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or stated["normalizer"]:
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in stated["added_tokens"]}
        ranks = {
            bytes(letters[c] for c in token): i
            for token, i in vocabulary.items()
            if token not in self.special
        }
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.bytes_of |= {i: token.encode("utf-8") for token, i in self.special.items()}
        self.ranks = ranks
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.words: dict[str, tuple[int, ...]] = {}

    @cached_property
    def library(self) -> tiktoken.Encoding:
        """What encodes short texts; decoding does without it."""
        return tiktoken.Encoding(
            "bpe", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=self.special
        )

    def encode(self, text: str) -> list[int]:
        """The token ids of a whole text."""
        if not text:
            return []
        if ODD_SPACE.search(text):
            return list(chain.from_iterable(map(self.encode_word, WORD_START.split(text))))
        first, *others = text.split(" ")
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        known = self.words
        for word in set(others).difference(known):
            known[word] = self.encode_word(" " + word)
        return [*self.encode_word(first), *chain.from_iterable(map(known.__getitem__, others))]

    def encode_word(self, word: str) -> tuple[int, ...]:
        """The tokens of a text between two certain token boundaries."""
        if len(word) <= LEAF_CHARS:
            return tuple(self.library.encode(word, allowed_special="all"))
        ids: list[int] = []
        for part in self.special_split.split(word) if self.special else [word]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for piece in regex.finditer(SPLIT, part):
                    ids += self.encode_unsplit(piece[0])
        return tuple(ids)

    def encode_unsplit(self, piece: str) -> list[int]:
        """The tokens of one piece of the split pattern, however long."""
        leaves = [piece[i : i + LEAF_CHARS] for i in range(0, len(piece), LEAF_CHARS)]
        parts = self.library.encode_ordinary_batch(leaves)
        while len(parts) > 1:
            joined = [self.join(a, b) for a, b in zip(parts[::2], parts[1::2], strict=False)]
            parts = joined + parts[len(joined) * 2 :]
        return parts[0]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the text of ``left`` followed by that of ``right``."""
        size = FIRST_WINDOW
        while True:
            start, end = max(0, len(left) - size), min(len(right), size)
            while start and self.inside_character(left[start]):
                start -= 1
            while end < len(right) and self.inside_character(right[end]):
                end += 1
            window = self.library.encode_ordinary(
                self.raw(left[start:] + right[:end]).decode("utf-8")
            )
            if (start == 0 or window[0] == left[start]) and (
                end == len(right) or window[-1] == right[end - 1]
            ):
                return left[:start] + window + right[end:]
            size *= 2

    def inside_character(self, token: int) -> bool:
        """Whether a token begins with a continuation byte of a character."""
        return 0x80 <= self.bytes_of[token][0] < 0xC0

    def raw(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, special tokens included; broken characters become U+FFFD."""
        return self.raw(ids).decode("utf-8", "replace")


def vocabulary_loader(docs: DataFrame, path: str) -> Callable[[], ByteBPE]:
    """Send the tokenizer file (a few MB) to the executors; returns what loads it there."""
    context = docs.sparkSession.sparkContext
    with open(path, encoding="utf-8") as file:
        definition = context.broadcast(file.read())
    return lambda: ByteBPE(definition.value)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", keep=None) -> DataFrame:
    """Add ``token_ids``, the tokens of every whole text under the tokenizer file."""
    load = vocabulary_loader(docs, tokenizer)

    def compute():
        vocabulary = load()
        return lambda texts: [list(map(vocabulary.encode, texts))]

    return with_computed(docs, text, [("token_ids", "array<int>")], compute, keep)


def decode_tokens(
    docs: DataFrame, tokenizer: str, tokens: str = "token_ids", keep=None
) -> DataFrame:
    """Add ``decoded_text``, the text that the token ids stand for."""
    load = vocabulary_loader(docs, tokenizer)

    def compute():
        vocabulary = load()
        return lambda rows: [[vocabulary.decode(ids or []) for ids in rows]]

    return with_computed(docs, tokens, [("decoded_text", "string")], compute, keep)
