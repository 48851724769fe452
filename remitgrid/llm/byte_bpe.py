"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one BPE encoding, and dropping its last
token leaves the encoding of a shorter prefix. So one token per prefix, the last one,
describes the encodings of all prefixes. Text can then be appended without touching
what is stored, and an edit only needs the prefixes behind it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitgrid.llm.common import add_columns, read, set_aside

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# How these vocabularies split text into pieces; no token spans two pieces.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Pieces whose encoding a task remembers before it starts afresh.
REMEMBERED_PIECES = 400_000

NEVER = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank (and id) of each token in a rank file: a base64 token and a number per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Tokens by rank, and for each the two tokens whose merge makes it.

    A token that merging its own bytes never produces has no halves; it can only
    stand for a whole piece.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.halves = {rank: self._split(token) for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)

    def _split(self, token: bytes) -> tuple[int, int] | None:
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank > self.ranks[token]:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else (NEVER, NEVER)


class _Neighbours(dict):
    """Whether two tokens can stand next to each other, worked out when first asked.

    They cannot if BPE would merge across their border before both are complete. The
    tokens at the border grow as merges of lower rank happen first; of equal ranks the
    left one does.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def _edge(self, token: int, side: int) -> list[int]:
        edge = [token]
        while (part := self.vocabulary.halves[edge[-1]][side]) != NEVER:
            edge.append(part)
        return edge[::-1]

    def __missing__(self, pair: tuple[int, int]) -> bool:
        tokens, ranks = self.vocabulary.tokens, self.vocabulary.ranks
        left, right = self._edge(pair[0], 1), self._edge(pair[1], 0)
        i = j = 0
        while True:
            grow_left = left[i + 1] if i + 1 < len(left) else NEVER
            grow_right = right[j + 1] if j + 1 < len(right) else NEVER
            across = ranks.get(tokens[left[i]] + tokens[right[j]], NEVER)
            if across < grow_left and across <= grow_right and across != NEVER:
                apart = False
                break
            if grow_left == grow_right == NEVER:
                apart = True
                break
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1
        self[pair] = apart
        return apart


class PrefixEncoder:
    """Encodes pieces; ``last_tokens`` is the state that appends and edits build on."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.neighbours = _Neighbours(vocabulary)
        self.usable = {t: r for t, r in vocabulary.ranks.items() if vocabulary.halves[r] is not None}

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of each prefix of ``piece`` (index 0, the empty prefix, holds -1).

        ``known`` are the entries of a shared beginning: all of a text that ``piece``
        extends, or those up to an edit. They are taken over as they are.
        """
        last = list(known or [-1])
        usable, neighbours, longest = self.usable.get, self.neighbours, self.vocabulary.longest
        for end in range(len(last), len(piece) + 1):
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                token = usable(piece[start:end])
                if token is not None and (start == 0 or neighbours[last[start], token]):
                    last.append(token)
                    break
            else:
                raise ValueError(f"the vocabulary cannot write byte {piece[end - 1]}")
        return last

    def tokens_of(self, last: list[int]) -> list[int]:
        """The encoding that the last tokens of all prefixes describe."""
        found, end = [], len(last) - 1
        while end:
            found.append(last[end])
            end -= len(self.vocabulary.tokens[last[end]])
        return found[::-1]

    def encode_pieces(self, pieces: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """The encoding of each piece, in sorted order, where neighbours share beginnings."""
        last, before = [-1], b""
        for piece in sorted(pieces):
            last = self.last_tokens(piece, last[: len(commonprefix((piece, before))) + 1])
            before = piece
            whole = self.vocabulary.ranks.get(piece)
            yield piece, [whole] if whole is not None else self.tokens_of(last)


class PieceIds(dict):
    """Token ids of each piece of text, as little-endian 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.encoder = PrefixEncoder(vocabulary)
        self.split = regex.compile(SPLIT_PATTERN).findall

    def pieces(self, texts: list[str | None]) -> list[list[str]]:
        """The pieces of each text (none of a missing one), all of them then known here."""
        found = [self.split(text) if text else [] for text in texts]
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        new = {piece for piece in set().union(*found) if piece not in self}
        for piece, ids in self.encoder.encode_pieces(map(str.encode, new)):
            self[piece.decode()] = b"".join(i.to_bytes(4, "little") for i in ids)
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        return [b"".join(map(self.__getitem__, pieces)) for pieces in self.pieces(texts)]


def decode(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, memoryview(ids).cast("I")))


def encode_texts(
    docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids", decoded: str | None = None
) -> DataFrame:
    """Add the token ids of a text column, as little-endian 32-bit integers in a binary.

    With ``decoded`` the ids are also decoded, into a binary column of that name. A
    missing or empty text has no tokens. Columns that already have these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks))

    def make(pieces: PieceIds, texts: pa.Array) -> list[pa.Array]:
        encoded = pieces.encode(texts.to_pylist())
        columns = [pa.array(encoded, pa.binary())]
        if decoded:
            tokens = pieces.encoder.vocabulary.tokens
            columns.append(pa.array([decode(x, tokens) for x in encoded], pa.binary()))
        return columns

    outputs = f"`{ids}` binary" + (f", `{decoded}` binary" if decoded else "")
    return add_columns(docs, [text], outputs, make, lambda: PieceIds(shared.value))


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document the number of tokens and the SHA-256 of its ids and of the decoded text.

    Comparing the second digest with that of the text shows that nothing was lost.
    """
    coded = encode_texts(docs.select("doc_id", "text"), ranks, decoded="decoded")
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; the vocabulary lies in the folder TOKENIZER_DIR."""
    return token_digests(read(spark, data_dir, "documents"), read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as token ids, with ``is_exact``: whether these decode to the text."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    coded = encode_texts(set_aside(docs), ranks, decoded="decoded")
    added = {
        "token_ids": F.col("token_ids"),
        "n_tokens": (F.octet_length("token_ids") / 4).cast("long"),
        "is_exact": F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary"),
    }
    kept = [F.col(c) if c == "doc_id" else F.col("row").getField(c).alias(c) for c in docs.columns if c != "text" and c not in added]
    return coded.select(*kept, *[column.alias(name) for name, column in added.items()])
