"""Token ids packed into rows of one length, ready to train on.

Documents are tokenised where they lie and packed in pools of bounded size,
so nothing is shuffled and a lost task is simply run again. In a pool the
longest piece goes first, each into the row whose remaining room it fills
best; a segment tree over the possible rooms finds that row.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame

PACKED = (
    "ids binary, positions binary, segment_ends array<int>, doc_ids array<long>, offsets array<int>, n_tokens int"
)

# How the tokenizer's vocabulary expects text to be split.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


# Longer runs of white space exceed what the splitting pattern may look back over.
_LONG_GAP = re.compile(r"\s{50000}")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def _token_ids(encode: Callable[[str], list[int]], text: str) -> list[int]:
    """Ids of ``text``, which is cut inside very long runs of white space."""
    if not _LONG_GAP.search(text):
        return encode(text)
    cuts = [0, *[gap.end() for gap in _LONG_GAP.finditer(text)], len(text)]
    return [token for start, end in zip(cuts, cuts[1:]) for token in encode(text[start:end])]


class _Rooms:
    """Rows by their remaining room, with a segment tree to find the tightest fit."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = defaultdict(list)

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        at = room + self.leaves
        while at:
            self.open[at] += 1
            at >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the least room that holds ``size``; None if there is none."""
        at = size + self.leaves
        while not self.open[at]:
            while at & 1:  # of a right child, what lies further right hangs on an ancestor
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        room = at - self.leaves
        while at:
            self.open[at] -= 1
            at >>= 1
        return room, self.rows[room].pop()


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Rows of item numbers, largest items first, each in the fullest row that still holds it."""
    rooms = _Rooms(length)
    rows: list[list[int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, row = rooms.take(sizes[item]) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        if room > sizes[item]:
            rooms.add(room - sizes[item], row)
    return rows


def _pack(pool: list[tuple[int | None, int, np.ndarray]], length: int, pad: int, kind: type) -> pd.DataFrame:
    out = []
    for row in best_fit([len(ids) for _, _, ids in pool], length):
        parts = [pool[i] for i in row]
        sizes = np.array([len(ids) for _, _, ids in parts])
        ends = np.cumsum(sizes)
        ids = np.full(length, pad, kind)
        ids[: ends[-1]] = np.concatenate([ids for _, _, ids in parts])
        positions = np.arange(length, dtype=kind)
        positions[: ends[-1]] -= np.repeat(ends - sizes, sizes).astype(kind)
        positions[ends[-1] :] -= kind(ends[-1])
        out.append(
            (ids.tobytes(), positions.tobytes(), ends.tolist(), [p[0] for p in parts], [p[1] for p in parts], int(ends[-1]))
        )
    return pd.DataFrame(out, columns=["ids", "positions", "segment_ends", "doc_ids", "offsets", "n_tokens"])


def pack_documents(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    ranks_file: str | None = None,
    length: int = 2048,
    end_id: int = 50256,
    pool_tokens: int = 2_000_000,
) -> DataFrame:
    """Rows of ``length`` token ids; see ``PACKED`` for the columns.

    ``ids`` and ``positions`` are little-endian 16-bit numbers, one row of the
    id matrix and its positions, which start again at 0 with each segment.
    ``segment_ends`` are the cumulative lengths of the segments, ``doc_ids``
    and ``offsets`` tell which document each comes from and at which token of
    it. What follows the last segment is padding with ``end_id``.

    Each text ends with ``end_id``. A text longer than a row is cut into full
    rows and a rest, so no token is lost. Null and empty texts add nothing;
    repeated rows are packed as often as they occur. ``ranks_file`` defaults to
    ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.
    """
    if not 0 < length <= 1 << 16:
        raise ValueError("a row holds 1 to 65,536 tokens")
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    kind = np.uint16

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoding(ranks).encode_ordinary
        pool: list[tuple[int | None, int, np.ndarray]] = []
        held = 0
        for batch in batches:
            for doc, value in zip(batch["id"], batch["text"]):
                if not value:
                    continue
                ids = np.array([*_token_ids(encode, value), end_id], kind)
                doc = None if doc is None else int(doc)
                pool += [(doc, at, ids[at : at + length]) for at in range(0, len(ids), length)]
                held += len(ids)
                if held >= pool_tokens:
                    yield _pack(pool, length, end_id, kind)
                    pool, held = [], 0
        if pool:
            yield _pack(pool, length, end_id, kind)

    # Ids travel as text: next to a null, pandas would turn them into doubles.
    return docs.selectExpr(f"cast(cast(`{key}` as long) as string) as id", f"`{text}` as text").mapInPandas(pack, PACKED)


def unpack_ids(packed: DataFrame) -> DataFrame:
    """(doc_id, offset, ids) for each segment of packed rows, the ids as an array."""

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for ids, ends, docs, offsets in zip(batch["ids"], batch["segment_ends"], batch["doc_ids"], batch["offsets"]):
                parts = np.split(np.frombuffer(ids, np.uint16).astype(np.int32), ends)[:-1]
                rows += [(None if d is None else int(d), int(at), part) for d, at, part in zip(docs, offsets, parts)]
            found = pd.DataFrame(rows, columns=["doc_id", "offset", "ids"], dtype=object)
            yield found.astype({"doc_id": "Int64", "offset": int})

    packed = packed.withColumn("doc_ids", packed["doc_ids"].cast("array<string>"))
    return packed.mapInPandas(segments, "doc_id long, offset int, ids array<int>")
