"""Token counts that follow edits without encoding the whole text again.

A document's pieces (the units that the tokenizer encodes on their own) are held in a
segment tree: each leaf holds a run of pieces, each inner node the characters and tokens
below it. An edit re-encodes the pieces it touches and those beside them whose ends
could change, then updates the sums on the way to the root.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from remitgrid.llm.byte_bpe import RANK_FILE, PieceIds, Vocabulary, read_ranks
from remitgrid.llm.common import add_columns, read

PIECES_PER_LEAF = 64

# A piece's end depends on at most this many characters behind it.
LOOKAHEAD = 2

# What is replaced before a corpus is shared: mail addresses, assigned secrets, phone and card numbers.
REDACTIONS = [
    (r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+", "<email>"),
    (r"(?<==\s?\")[0-9A-Za-z_/+-]{20,}(?=\")", "<secret>"),
    (r"\+?\d[\d ().-]{7,}\d", "<number>"),
]


class TokenTree:
    """Characters and tokens of a text that edits can change."""

    def __init__(self, pieces: list[str], count: Callable[[list[str]], int], split: Callable[[str], list[str]]):
        self.count, self.split = count, split
        self.leaves = [pieces[i : i + PIECES_PER_LEAF] for i in range(0, len(pieces), PIECES_PER_LEAF)] or [[]]
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        for i, leaf in enumerate(self.leaves, self.width):
            self.chars[i], self.tokens[i] = sum(map(len, leaf)), count(leaf)
        for i in range(self.width - 1, 0, -1):
            self._add_up(i)
        self.encoded_again = 0

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def text(self) -> str:
        return "".join(map("".join, self.leaves))

    def _find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character position, and where the leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def _set(self, leaf: int, pieces: list[str]) -> None:
        self.leaves[leaf] = pieces
        node = leaf + self.width
        self.chars[node], self.tokens[node] = sum(map(len, pieces)), self.count(pieces)
        while node := node // 2:
            self._add_up(node)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to before ``end``."""
        first, at = self._find(max(0, start - LOOKAHEAD - 1))
        head = 0
        while head < len(self.leaves[first]) and at + len(self.leaves[first][head]) < start - LOOKAHEAD:
            at += len(self.leaves[first][head])
            head += 1
        before, shift = self.leaves[first][:head], len(new) - (end - start)
        old, stop = list(self.leaves[first][head:]), first + 1
        while True:
            whole = stop == len(self.leaves)
            text = "".join(old)
            text = text[: start - at] + new + text[end - at :]
            borders, place = {len(text)} if whole else set(), shift
            for piece in old:
                place += len(piece)
                borders.add(place)
            fresh, place = [], 0
            for piece in self.split(text):
                fresh.append(piece)
                place += len(piece)
                settled = whole or place + LOOKAHEAD < len(text)
                if settled and place >= start - at + len(new) and place in borders and (place > shift or whole):
                    break
            else:
                if not whole:
                    old += self.leaves[stop]
                    stop += 1
                    continue
            break
        # From a border shared with the old text on, the old pieces stand.
        kept, left = [], place - shift
        for piece in old:
            if left <= 0:
                kept.append(piece)
            left -= len(piece)
        self.encoded_again += len(fresh)
        for leaf in range(first + 1, stop):
            self._set(leaf, [])
        self._set(first, before + fresh + kept)


def count_with_redactions(
    docs: DataFrame, ranks: dict[bytes, int], redactions: list[tuple[str, str]] = REDACTIONS, text: str = "text"
) -> DataFrame:
    """Add the tokens of each text as it is and once the redactions are applied.

    Adds ``n_tokens``, ``n_edits``, ``n_tokens_redacted`` and ``n_pieces_encoded_again``.
    Missing and empty texts count 0. Columns that already have these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks))
    pattern = "|".join(f"({p})" for p, _ in redactions)
    replacements = [r for _, r in redactions]

    def make(state: tuple, texts: pa.Array) -> list[pa.Array]:
        known, singles, edits = state
        texts = texts.to_pylist()

        def count(pieces: list[str]) -> int:
            try:
                return sum(map(len, map(known.__getitem__, pieces))) // 4
            except KeyError:
                # An edit made a piece that no text has had yet.
                for piece in pieces:
                    if piece not in known:
                        known.pieces([piece])
            return count(pieces)

        rows = []
        for whole, pieces in zip(texts, known.pieces(texts)):
            tree = TokenTree(pieces, count, known.split)
            before, found = tree.n_tokens, []
            # Most texts need no edit, and the patterns alone tell so much faster than joined.
            if whole and any(search(whole) for search in singles):
                found = list(edits(whole))
            for match in reversed(found):
                tree.replace(*match.span(), replacements[match.lastindex - 1])
            rows.append((before, len(found), tree.n_tokens, tree.encoded_again))
        return [pa.array(column, pa.int64()) for column in zip(*rows)]

    def setup() -> tuple:
        return PieceIds(shared.value), [regex.compile(p).search for p, _ in redactions], regex.compile(pattern).finditer

    outputs = "n_tokens bigint, n_edits bigint, n_tokens_redacted bigint, n_pieces_encoded_again bigint"
    return add_columns(docs, [text], outputs, make, setup)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document before and after redaction: what a shared corpus will hold."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return count_with_redactions(docs, ranks).drop("text")
