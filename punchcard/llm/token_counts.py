"""Counting unigram tokens without building them.

A unigram tokenizer splits a text into the vocabulary pieces with the highest
total score. To know only how many there are, a Viterbi pass keeps two numbers
per position, the best score and its number of pieces, for as many positions as
the longest piece has letters. An Aho-Corasick automaton over the vocabulary
lists the pieces that end at each position.

Ties follow the tokenizer's rule: of equally good splits the one whose last
piece starts first wins. Letters without a piece cost a penalty each and count
as their UTF-8 bytes, for which the vocabulary has pieces of their own.

No piece holds a space inside, so words are counted on their own and
remembered; a vocabulary with such pieces is refused. A null or empty text has
no tokens.
"""

from __future__ import annotations

import math
import re

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from punchcard.llm.batches import with_computed

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 500_000
REMEMBERED_LENGTH = 64


class UnigramCounter:
    """Counts the tokens of texts under a vocabulary of scored pieces."""

    def __init__(self, pieces: dict[str, float]) -> None:
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
            raise ValueError("a piece of the vocabulary holds a space inside")
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.window = max(map(len, pieces)) + 1
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.known = frozenset(piece for piece in pieces if len(piece) == 1)
        self.remembered: dict[str, int] = {}

    def count_short_word(self, word: str) -> int:
        """Pieces in the best split of a short word whose letters all have pieces.

        At each end the automaton lists longer pieces, which start earlier, first.
        """
        best, pieces = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        for end, (length, score) in self.automaton.iter(word):
            start = end + 1 - length
            score += best[start]
            if score > best[end + 1]:
                best[end + 1], pieces[end + 1] = score, pieces[start] + 1
        return pieces[-1]

    def count_word(self, word: str) -> int:
        """Pieces in the best split of any word, in memory for one piece's length."""
        size = self.window
        best, pieces = [0.0] * size, [0] * size
        matches = self.automaton.iter(word)
        end, found = next(matches, (-1, None))
        for at, letter in enumerate(word):
            options = []
            while found is not None and end == at:
                options.append(found)
                end, found = next(matches, (-1, None))
            if letter not in self.known:
                options.append((1, None))
            score, count = None, 0
            for length, value in sorted(options, key=lambda option: -option[0]):
                start = (at + 1 - length) % size
                total = best[start] + (self.unknown if value is None else value)
                if score is None or total > score:
                    score = total
                    count = pieces[start] + (len(letter.encode()) if value is None else 1)
            best[(at + 1) % size], pieces[(at + 1) % size] = score, count
        return pieces[len(word) % size]

    def count(self, text: str) -> int:
        """Tokens of a whole text, which the tokenizer starts with a space."""
        if not text:
            return 0
        total, remembered = 0, self.remembered
        if len(remembered) > REMEMBERED_WORDS:
            remembered.clear()
        first, *others = text.replace(SPACE, " ").split(" ")
        spaces = SPACE
        for word in (first, *others):
            if not word:
                spaces += SPACE
                continue
            marked = spaces + word
            spaces = SPACE
            count = remembered.get(marked)
            if count is None:
                if len(marked) > REMEMBERED_LENGTH:
                    count = self.count_word(marked)
                elif self.known.issuperset(marked):
                    count = remembered[marked] = self.count_short_word(marked)
                else:
                    count = remembered[marked] = self.count_word(marked)
            total += count
        return total + (self.count_word(spaces[:-1]) if len(spaces) > 1 else 0)


def load_pieces(model_file: str) -> dict[str, float]:
    """The ordinary pieces of a SentencePiece model with their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return {
        model.id_to_piece(i): model.get_score(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))
    }


def count_tokens(docs: DataFrame, model_file: str, text: str = "text", keep=None) -> DataFrame:
    """Add ``n_tokens``, the unigram tokens of every whole text under the model's pieces."""
    pieces = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file))

    def compute():
        counter = UnigramCounter(pieces.value)
        return lambda texts: [list(map(counter.count, texts))]

    return with_computed(docs, text, [("n_tokens", "long")], compute, keep)
