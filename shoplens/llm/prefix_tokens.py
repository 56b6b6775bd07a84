"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Byte-pair encoding merges the lowest-ranked pair of neighbours until none is
left.  Its result can be read off a table instead: every prefix of a piece
has exactly one last token with which its encoding can end, namely the token
that does not merge differently with the last token of the prefix before it.
Storing that token for every prefix gives the encoding by stepping back from
the end.  Appended bytes only add entries, and after an edit only the pieces
around it are encoded again.

Texts are first cut by a split pattern, and each piece is encoded by itself.
Vocabulary files hold one base64 token and its rank per line.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Split pattern that belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def fast_pattern(pattern: str) -> re.Pattern[str]:
    """The same pattern for ``re``, which is faster but knows no Unicode properties.

    Each property is written out as its ranges of characters up to U+FFFF.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    ranges = {name: "".join(f"\\U{ord(run[0]):08x}-\\U{ord(run[-1]):08x}"
                            for run in regex.findall(f"{name}+", every))
              for name in (r"\p{L}", r"\p{N}", r"\s")}

    def spelled(part: re.Match[str]) -> str:
        if part[0][0] == "[":
            return re.sub(r"\\p{\w}|\\s", lambda name: ranges[name[0]], part[0])
        return f"[^{ranges[r'\s']}]" if part[0] == r"\S" else f"[{ranges[part[0]]}]"

    return re.compile(re.sub(r"\[[^]]*\]|\\p{\w}|\\[sS]", spelled, pattern))


SPLIT = regex.compile(PATTERN)
FAST_SPLIT = fast_pattern(PATTERN)
BEYOND_FAST = re.compile("[\U00010000-\U0010ffff]")
# No piece goes from other text into white space, so a text can be cut there at any place.
BOUNDARY = regex.compile(r"(?<=\S)(?=\s)")
CHUNK = 1 << 20
CACHED_PIECES = 400_000
NEVER = 1 << 40
NO_TOKEN = -1


class Vocabulary:
    """Tokens by rank, the prefix table and a bounded memory of encoded pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # Every ending of a token, with the token's rank if it is one itself.
        self.endings = {token[i:]: NO_TOKEN for token in ranks for i in range(1, len(token))}
        self.endings.update(ranks)
        self.follows: dict[tuple[int, int], bool] = {}
        self.whole: dict[int, bool] = {}
        self.edges: dict[tuple[int, int], list[tuple[bytes, int]]] = {}
        self.pieces = PieceMemory(self)

    def merged(self, data: bytes, until: int = 1) -> list[bytes]:
        """Plain byte-pair encoding of one token's bytes, until so many parts are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > until:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i)
                           for i in range(len(parts) - 1))
            if rank == NEVER:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def can_start(self, token: int) -> bool:
        """Whether merging builds the token from its own bytes."""
        if token not in self.whole:
            self.whole[token] = len(self.merged(self.tokens[token])) == 1
        return self.whole[token]

    def edge_parts(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """Parts that stand at an edge of the token while it is built (side 0: left, -1: right).

        Each comes with the rank of the merge that takes it up into the next.
        """
        if (token, side) not in self.edges:
            part, taken = self.tokens[token], NEVER
            found = [(part, taken)]
            while len(part) > 1:
                taken = self.ranks[part]
                part = self.merged(part, 2)[side]
                found.append((part, taken))
            self.edges[token, side] = found
        return self.edges[token, side]

    def can_follow(self, before: int, token: int) -> bool:
        """Whether merging keeps the border between two neighbouring tokens.

        It is lost if parts on its two sides merge before either is taken up
        by its own token; of equal ranks the left one merges first.
        """
        pair = before, token
        if pair not in self.follows:
            if len(self.follows) >= CACHED_PIECES:
                self.follows.clear()
            get = self.ranks.get
            self.follows[pair] = not any(
                (rank := get(x + y, NEVER)) < left and rank <= right and rank < NEVER
                for x, left in self.edge_parts(before, -1)
                for y, right in self.edge_parts(token, 0))
        return self.follows[pair]

    def last_tokens(self, piece: bytes, known: Sequence[int] = ()) -> list[int]:
        """Last token of the encoding of ``piece[:1]``, ``piece[:2]`` and so on.

        ``known`` is the table of a shorter prefix, which an append extends.
        """
        last, get, follows = list(known), self.endings.get, self.follows
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = get(piece[start:end])
                if token is None:
                    raise ValueError(f"no token of the vocabulary ends {piece[:end]!r}")
                if token == NO_TOKEN:
                    continue
                if not start:
                    fits = self.can_start(token)
                elif (fits := follows.get((last[start - 1], token))) is None:
                    fits = self.can_follow(last[start - 1], token)
                if fits:
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token of the vocabulary ends {piece[:end]!r}")
        return last

    def piece_ids(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is a token stays whole."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        last, ids, end = self.last_tokens(piece), [], len(piece)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as little-endian unsigned 32-bit integers."""
        return b"".join(b"".join(map(self.pieces.__getitem__, split_text(chunk)))
                        for chunk in text_chunks(text))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def edit(self, text: str, ids: bytes, start: int, stop: int, new: str) -> tuple[str, bytes]:
        """Replace ``text[start:stop]`` and encode only the pieces around it again.

        Returns the new text and its ids; ``start = stop = len(text)`` appends.
        """
        left = next((m.start() for m in BOUNDARY.finditer(text[:start], max(0, start - 200))),
                    0)
        after = BOUNDARY.search(text, stop + 1)
        right = after.start() if after else len(text)
        ends = np.cumsum([len(self.tokens[i]) for i in np.frombuffer(ids, "<u4").tolist()])
        head = np.searchsorted(ends, len(text[:left].encode()), side="right") if left else 0
        tail = np.searchsorted(ends, len(text[:right].encode()), side="right")
        changed = text[left:start] + new + text[stop:right]
        return (text[:start] + new + text[stop:],
                ids[:4 * head] + self.encode(changed) + ids[4 * tail:])


class PieceMemory(dict):
    """Packed ids of pieces seen lately; emptied when full, which only costs time."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.vocabulary.piece_ids(piece.encode()), "<u4").tobytes()
        if len(piece) < 64:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def split_text(text: str) -> list[str]:
    """The pieces of a text, which are encoded separately."""
    return (SPLIT if BEYOND_FAST.search(text) else FAST_SPLIT).findall(text)


def text_chunks(text: str, size: int = CHUNK) -> Iterator[str]:
    """Cut a long text where no piece can span."""
    start = 0
    while len(text) - start > size:
        cut = BOUNDARY.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks of a vocabulary file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split,
                                                                      lines.splitlines())}


@cache
def vocabulary(lines: bytes) -> Vocabulary:
    """One vocabulary per worker process, kept over its tasks."""
    return Vocabulary(parse_ranks(lines))


def encoded(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id`` and packed ``ids`` of every text; null texts are encoded as empty.

    The vocabulary file is read once where the query starts and sent to the
    tasks as a broadcast, so executors need no copy of it.
    """
    with open(vocabulary_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = vocabulary(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": [
                    words.encode(text or "") for text in part["text"]]})

    return docs.select("doc_id", "text").mapInPandas(
        encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decoded(ids: Column, tokens: DataFrame, vocabulary_file: str) -> Column:
    """Bytes that a column of packed ids stands for."""
    with open(vocabulary_file, "rb") as file:
        shared = tokens.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("binary")
    def decode(packed: pd.Series) -> pd.Series:
        words = vocabulary(shared.value)
        return pd.Series([words.decode(p) for p in packed], dtype=object)
    return decode(ids)
