"""Benchmark passages inside training documents, allowing for edits.

By the q-gram lemma a copy of an item with at most k edits keeps at least
``m - q + 1 - k * q`` of its q-grams, all within k + 1 neighbouring diagonals
of the alignment. Shared q-grams are counted in overlapping bands of
diagonals, bands below the bound are dropped, and the rest are settled by a
banded alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import grams

Q = 8
BITS = 22
_LEAK = "item_id:long,first:int,last:int,edits:int"


@dataclass
class PassageIndex:
    """Folded benchmark items and their q-grams, ordered by hash bucket."""

    ids: np.ndarray
    folded: list[np.ndarray]
    budgets: np.ndarray
    needed: np.ndarray
    starts: np.ndarray  # first entry of each bucket; one more at the end
    items: np.ndarray
    places: np.ndarray


def _folded(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and digits with single gaps, and their places in the text."""
    return grams.squeezed(grams.letters(text, digits=True))


def index_passages(items: list[tuple[int, str]], edit_share: float) -> PassageIndex:
    """Index a block of items; those with fewer than Q letters cannot be found and are left out."""
    kept = [(i, _folded(text)[0]) for i, text in items]
    kept = [(i, codes) for i, codes in kept if len(codes) >= Q + 2]
    sizes = np.array([len(codes) for _, codes in kept], int)
    budgets = np.minimum((sizes * edit_share).astype(int), np.maximum(sizes - Q, 0) // Q)
    found = [grams.gram_buckets(codes, (Q,), BITS)[0] for _, codes in kept]
    buckets = np.concatenate([np.zeros(0, np.uint32), *found])
    order = np.argsort(buckets, kind="stable")
    items_at = np.repeat(np.arange(len(kept)), [len(f) for f in found])
    places = np.concatenate([np.zeros(0, int), *[np.arange(len(f)) for f in found]])
    return PassageIndex(
        np.array([i for i, _ in kept], np.int64),
        [codes for _, codes in kept],
        budgets,
        sizes - Q + 1 - budgets * Q,
        np.searchsorted(buckets[order], np.arange((1 << BITS) + 1)).astype(np.int32),
        items_at[order].astype(np.int32),
        places[order].astype(np.int32),
    )


def banded_edits(item: np.ndarray, text: np.ndarray, start: int, width: int) -> tuple[int, int]:
    """Fewest edits between ``item`` and any stretch of ``text``, and where that stretch ends.

    Only alignments on the diagonals ``start`` to ``start + width - 1`` count.
    """
    steps = np.arange(width)
    far = len(item) + len(text)
    row = np.where((start + steps >= 0) & (start + steps <= len(text)), 0, far)
    for i, code in enumerate(item):
        at = start + i + steps
        inside = (at >= 0) & (at < len(text))
        differs = np.where(inside, text[np.clip(at, 0, len(text) - 1)] != code, far)
        down = np.append(row[1:] + 1, far)
        row = np.minimum(row + differs, down)
        row = np.minimum.accumulate(row - steps) + steps
    ends = start + len(item) + steps
    row = np.where((ends >= 0) & (ends <= len(text)), row, far)
    best = int(np.argmin(row))
    return int(row[best]), int(ends[best])


def find_passages(text: str | None, index: PassageIndex) -> list[tuple[int, int, int, int]]:
    """(item id, first index, end index, edits) of each item found in ``text``, its best place."""
    codes, at = _folded(text or "")
    if len(codes) < Q or not len(index.ids):
        return []
    buckets = grams.gram_buckets(codes, (Q,), BITS)[0]
    first = index.starts[buckets]
    many = index.starts[buckets + 1] - first
    hit = np.flatnonzero(many)
    if not len(hit):
        return []
    many = many[hit]
    entry = np.repeat(first[hit] - np.cumsum(many) + many, many) + np.arange(many.sum())
    item = index.items[entry]
    common = np.bincount(item, minlength=len(index.ids)) >= index.needed
    keep = common[item]
    if not keep.any():
        return []
    item = item[keep].astype(np.int64)
    diagonal = np.repeat(hit, many)[keep] - index.places[entry[keep]]
    step = index.budgets[item] + 1
    low = diagonal // step
    span = 2 * len(codes) + 4 * int(max(map(len, index.folded)))
    bands = np.concatenate([item * span + low, item * span + low - 1]) + span // 2
    keys, counts = np.unique(bands, return_counts=True)
    owner = keys // span
    good = counts >= index.needed[owner]
    best: dict[int, tuple[int, int, int]] = {}
    for band, i in zip((keys[good] % span - span // 2).tolist(), owner[good].tolist()):
        budget = int(index.budgets[i])
        if i in best and best[i][0] == 0:
            continue
        start = band * (budget + 1)
        edits, end = banded_edits(index.folded[i], codes, start, 2 * (budget + 1))
        if edits <= budget and (i not in best or edits < best[i][0]):
            begin = max(0, end - len(index.folded[i]))
            best[i] = (edits, int(max(0, at[begin])), int(min(at[min(end, len(at)) - 1], len(text) - 1)) + 1)
    return [(int(index.ids[i]), a, b, edits) for i, (edits, a, b) in sorted(best.items())]


def passage_blocks(
    benchmark: DataFrame, text: str, key: str, edit_share: float, block_chars: int
) -> Iterator[PassageIndex]:
    """Indexes over the benchmark in blocks of about ``block_chars`` characters."""
    rows = benchmark.where(F.col(text).isNotNull() & F.col(key).isNotNull())
    block: list[tuple[int, str]] = []
    size = 0
    for item, passage in rows.select(F.col(key).cast("long"), F.col(text)).toLocalIterator():
        block.append((item, passage))
        size += len(passage)
        if size >= block_chars:
            yield index_passages(block, edit_share)
            block, size = [], 0
    if block:
        yield index_passages(block, edit_share)


def passages_in(text: Column, index: PassageIndex) -> Column:
    """Array of the index's items found in the text, with their places and edits."""

    @F.pandas_udf("array<struct<" + _LEAK + ">>")
    def search(texts: pd.Series) -> pd.Series:
        names = ("item_id", "first", "last", "edits")
        return pd.Series([[dict(zip(names, row)) for row in find_passages(t, index)] for t in texts])

    return search(text)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    item_text: str = "text",
    item_key: str = "item_id",
    edit_share: float = 0.08,
    block_chars: int = 4_000_000,
) -> DataFrame:
    """(doc_id, item_id, first, last, edits) for each benchmark item a document holds.

    An item counts as held if a stretch of the document equals it up to
    ``edit_share`` of its length in edits, comparing lower-case letters,
    digits and gaps. Null texts hold nothing and null items are ignored.
    """
    found = None
    for index in passage_blocks(benchmark, item_text, item_key, edit_share, block_chars):
        part = docs.select(
            F.col(key).alias("doc_id"), F.inline(passages_in(F.col(text), index))
        )
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id long," + _LEAK.replace(":", " "))
    return found


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_text: str = "text",
    item_key: str = "item_id",
    edit_share: float = 0.08,
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Documents that hold no benchmark item."""
    for index in passage_blocks(benchmark, item_text, item_key, edit_share, block_chars):
        docs = docs.where(F.size(passages_in(F.col(text), index)) == 0)
    return docs
