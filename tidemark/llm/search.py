"""Ranked search of all documents for a set of texts, one term at a time.

A document scores by the terms that it shares with an item: rare terms weigh
more, repeats count for less and less, and long documents need more of them.
Scores are whole numbers, so every machine and every order of adding gives the
same ranking.

Each task searches its own documents. It works through an item's terms from
the rarest to the commonest and keeps a running score, an accumulator, for each
document met. As soon as the terms still to come could not lift a new document
to the score of the current k-th, no accumulator is added; those that exist are
updated to their exact scores. A first search of one document in sixteen gives
a score that the best documents reach at least, so most tasks return few rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import staged

FOUND = "item int, doc_id long, score long"
POSTINGS = "doc_id long, n long, terms array<int>, times array<int>"

# In UTF-8, letters and digits of ASCII and all that lies beyond ASCII.
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")


def terms_of(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text in order: letters, digits and all characters beyond ASCII, A to Z in lower case."""
    return _TERM.findall(text.lower())


class _Items(NamedTuple):
    """Items to search for: their distinct terms, as numbers, rarest first, and the weight of each term."""

    terms: list[np.ndarray]
    weights: np.ndarray


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document's length in terms and which of the numbered terms it holds how often; without terms no row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, terms, times, ends = [], [], [], [], [0]
            for row, text in enumerate(batch.column("text").to_pylist()):
                words = terms_of(text or b"")
                if words:
                    held = [(numbers[word], n) for word, n in Counter(words).items() if word in numbers]
                    rows.append(row)
                    sizes.append(len(words))
                    terms += [term for term, _ in held]
                    times += [n for _, n in held]
                    ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (terms, times)]
            ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    return docs.mapInArrow(count, POSTINGS)


def best_documents(
    items: _Items, floors: np.ndarray, top: int, ids: np.ndarray, starts: np.ndarray, rows: np.ndarray, parts: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(item, document ids, scores) of the ``top`` best documents that score at least the item's floor.

    The documents holding term ``t`` are ``rows[starts[t]:starts[t + 1]]``, and
    ``parts`` are what the term's occurrences in them add, before its weight.
    """
    most = np.zeros(len(items.weights), np.int64)
    held = np.flatnonzero(np.diff(starts))
    most[held] = np.maximum.reduceat(parts, starts[held]) if len(held) else 0
    most *= items.weights
    for item, terms in enumerate(items.terms):
        terms = terms[most[terms] > 0]
        still = np.cumsum(most[terms][::-1])[::-1]
        scores = np.zeros(len(ids), np.int64)
        floor, adding = max(int(floors[item]), 1), True
        for term, ahead in zip(terms, still):
            if adding and len(ids) >= top:
                floor = max(floor, int(np.partition(scores, -top)[-top]))
            adding = adding and ahead >= floor
            here = slice(starts[term], starts[term + 1])
            docs, new = rows[here], parts[here] * items.weights[term]
            if not adding:
                known = scores[docs] > 0
                docs, new = docs[known], new[known]
            scores[docs] += new
        found = np.flatnonzero(scores >= floor)
        if len(found):
            found = found[np.lexsort((ids[found], -scores[found]))[:top]]
            yield item, ids[found], scores[found]


def _search(postings: DataFrame, items: _Items, floors: np.ndarray, top: int, n_docs: int, n_terms: int) -> DataFrame:
    """The best documents of each task for each item, not yet merged."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("terms")
            sizes = np.diff(lists.offsets.to_numpy())
            terms = lists.flatten().to_numpy()
            times = batch.column("times").flatten().to_numpy().astype(np.int64)
            # Python's numbers, since the product can pass 64 bits.
            norms = np.array([50 + 50 * n * n_docs // n_terms for n in batch.column("n").to_pylist()], np.int64)
            order = np.argsort(terms, kind="stable")
            rows = np.repeat(np.arange(len(sizes)), sizes)[order]
            times = times[order]
            parts = 1_000_000_000 * times // (1000 * times + 20 * norms[rows])
            starts = np.searchsorted(terms[order], np.arange(len(items.weights) + 1))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for item, docs, scores in best_documents(items, floors, top, ids, starts, rows, parts):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(docs), item, np.int32)), pa.array(docs), pa.array(scores)],
                    ["item", "doc_id", "score"],
                )

    return postings.mapInArrow(search, FOUND)


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_block(docs: DataFrame, texts: list[tuple[int | None, list[str]]], top: int) -> DataFrame:
    held = [sorted({term for text in one for term in terms_of(text.encode())}) for _, one in texts]
    numbers = {term: number for number, term in enumerate(sorted({term for one in held for term in one}))}
    postings = staged(_postings(docs, numbers), "search-postings")
    n_docs, n_terms = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()

    rarity = np.zeros(len(numbers), np.int64)
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        rarity[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in rarity], np.int64)
    terms = [np.array([numbers[term] for term in one], np.int64) for one in held]
    items = _Items([one[np.argsort(rarity[one], kind="stable")] for one in terms], weights)

    floors = np.zeros(len(texts), np.int64)
    some = postings.where(F.pmod(F.xxhash64("doc_id"), F.lit(16)) == 0)
    for item, score in _ranked(_search(some, items, floors, top, n_docs, n_terms), top).where(F.col("rank") == top).select("item", "score").collect():
        floors[item] = score
    found = _ranked(_search(postings, items, floors, top, n_docs, n_terms), top)
    names = docs.sparkSession.createDataFrame([(at, one) for at, (one, _) in enumerate(texts)], "item int, item_id long")
    return staged(found.join(names, "item").select("item_id", "rank", "doc_id", "score"), "search-results")


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    item_text: str = "text",
    item_key: str = "item_id",
    top: int = 50,
    block_chars: int = 4_000_000,
) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents for each item, all scores above 0.

    Equal scores rank by ascending id. Texts of rows that share an item's id are
    searched as one item; items and documents without terms find nothing, repeated
    documents each take a rank, and documents without an id are left out. Items are searched in blocks of about
    ``block_chars`` characters, so that what each task must hold is bounded.
    """
    docs = docs.selectExpr(f"cast(`{key}` as long) as doc_id", f"cast(`{text}` as binary) as text").where("doc_id is not null")
    items = items.selectExpr(f"cast(`{item_key}` as long) as item_id", f"`{item_text}` as text").where("text is not null")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        texts = [(r.item_id, r.texts) for r in rows.groupBy("item_id").agg(F.collect_set("text").alias("texts")).collect()]
        part = _search_block(docs, texts, top)
        found = part if found is None else found.unionByName(part)
    return found
