"""Subword pieces of a text, as a relational lattice over a fixed vocabulary.

A text is cut into words, each with its leading space. The substrings of the
corpus's frequent words are joined with the vocabulary; the matches are the
edges of a word's lattice, and a fold over them finds the path with the best
total score. Documents then look these words up in a broadcast table of fixed
size. A rare word's path is found by the same rules in the task that reads
the text, so texts are never shuffled.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.staging import batches_of, staged

MARK = "▁"
LONGEST_WORD = 64
_WORDS = re.compile(rf" ?[^\W\d_]{{1,{LONGEST_WORD}}}| ?(?:[^\w ]|[\d_]){{1,{LONGEST_WORD}}}| ")
_BYTE_SCORE = -20.0
# Texts whose words are looked up together.
_PORTION = 1000


def read_vocabulary(spark: SparkSession, path: str | None = None) -> DataFrame:
    """(piece, id, score, is_byte) of a SentencePiece model file.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    The file ranks its pieces; a piece's score here is its log frequency
    under Zipf's law, so a path's total favours few and common pieces. Byte
    pieces spell characters outside the vocabulary.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    rows = [
        (model.id_to_piece(i), i, -float(np.log(i + 10.0)), model.is_byte(i))
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    ]
    return spark.createDataFrame(rows, "piece string, id int, score double, is_byte boolean")


def split_words(text: str | None) -> list[str]:
    """Runs of letters and runs of other characters, each with its leading space.

    They join to the text again. Runs are cut after LONGEST_WORD characters.
    """
    return _WORDS.findall(text or "")


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` in portions of a few hundred rows, so that few texts are Python objects at a time."""
    for batch in batches:
        for at in range(0, len(batch), 250):
            yield batch.slice(at, 250)


def _count_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words that many texts share; one seen once in thousands of texts is not passed on."""
    seen: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        again = {word: n for word, n in seen.items() if n > 1}
        return pa.RecordBatch.from_arrays(
            [pa.array(again.keys(), pa.string()), pa.array(again.values(), pa.int64())], ["word", "n"]
        )

    for portion in _portions(batches):
        for text in portion.column("text"):
            seen.update(split_words(text.as_py()))
        if len(seen) > 100_000:
            yield counted()
            seen.clear()
    yield counted()


def segment_words(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(word, n, ids): the best-scored pieces of each row's distinct ``word``.

    Characters that no piece covers are spelled in bytes. Words partitioned
    by ``word`` stay where they are through all steps.
    """
    longest = vocabulary.agg(F.max(F.length("piece"))).first()[0]
    spelled = {r["piece"]: r["id"] for r in vocabulary.where("is_byte").collect()}
    byte_ids = F.array(*[F.lit(spelled.get(f"<0x{b:02X}>", 0)) for b in range(256)])

    def in_bytes(char: Column) -> Column:
        code = F.hex(F.encode(char, "utf-8"))
        return F.transform(
            F.sequence(F.lit(1), F.length(code), F.lit(2)),
            lambda i: F.get(byte_ids, F.conv(F.substring(code, i, F.lit(2)), 16, 10).cast("int")),
        )

    # A space in a word matches the vocabulary's mark for it; a mark in a text is spelled in bytes.
    known = vocabulary.where("not is_byte").select(F.replace("piece", F.lit(MARK), F.lit(" ")).alias("piece"), "id", "score")
    first, last = F.col("first"), F.col("last")
    edges = (
        # Grouping the edges again sorts them by word, which is quick if the words come sorted.
        words.sortWithinPartitions("word")
        .select("word", "n", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("last"))
        .select("*", F.explode(F.sequence(F.greatest(F.lit(1), last - longest + 1), last)).alias("first"))
        .select("*", F.substring("word", first, last - first + 1).alias("piece"))
        .join(F.broadcast(known), "piece", "left")
        .where("id is not null or first = last")
        .select(
            "word",
            "n",
            # A character that no piece covers is noted by its negative place until the path is known.
            F.struct(
                last, first, F.coalesce("score", F.lit(_BYTE_SCORE)).alias("score"), F.coalesce("id", -last).alias("id")
            ).alias("edge"),
        )
        .groupBy("word")
        .agg(F.first("n").alias("n"), F.sort_array(F.collect_list("edge")).alias("edges"))
    )

    def extend(best: Column, edge: Column) -> Column:
        """``best`` holds the best path to each position so far; edges come by their end."""
        before = F.get(best, edge["first"] - 1)
        path = F.struct(
            (before["total"] + edge["score"]).alias("total"), F.concat(before["ids"], F.array(edge["id"])).alias("ids")
        )
        reached = F.get(best, edge["last"])
        return (
            F.when(reached.isNull(), F.concat(best, F.array(path)))
            .when(path["total"] > reached["total"], F.concat(F.slice(best, 1, edge["last"]), F.array(path)))
            .otherwise(best)
        )

    start = F.array(F.struct(F.lit(0.0).alias("total"), F.array().cast("array<int>").alias("ids")))
    paths = edges.select(
        "word", "n", F.aggregate("edges", start, extend, lambda best: F.element_at(best, -1)["ids"]).alias("ids")
    )
    spelled_out = F.transform(
        "ids", lambda i: F.when(i < 0, in_bytes(F.substring("word", -i, F.lit(1)))).otherwise(F.array(i))
    )
    return paths.withColumn("ids", F.when(F.array_min("ids") < 0, F.flatten(spelled_out)).otherwise(F.col("ids")))


def _cut(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Where each text's words start, with the end of the last text's, and the words of all texts."""
    words = [pa.array(split_words(text.as_py()), pa.string()) for text in texts]
    starts = np.cumsum([0, *map(len, words)])
    return starts, pa.concat_arrays([pa.array([], pa.string()), *words]).dictionary_encode()


def _frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The most common words, ``most`` at most; words of about equal count come or stay together."""
    size = F.floor(F.log2("n") * 8)
    sizes = counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()
    taken = [row["size"] for row, total in zip(sizes, accumulate(row["count"] for row in sizes)) if total <= most]
    # A few thousand words a task: they are few bytes, but each has a lattice.
    return counts.where(size >= min(taken, default=1 << 30)).repartition(most // 4096 + 1, "word")


def word_segmenter(vocabulary: DataFrame) -> Callable[[str], list[int]]:
    """A function that gives one word the ids that ``segment_words`` gives it, for words not worth a shuffle."""
    rows = vocabulary.collect()
    spelled = {r["piece"]: r["id"] for r in rows if r["is_byte"]}
    byte_ids = [spelled.get(f"<0x{b:02X}>", 0) for b in range(256)]
    plain = [(r["piece"].replace(MARK, " "), r["score"], r["id"]) for r in rows if not r["is_byte"]]
    # The beginnings of all pieces are known too, so that a search ends where no longer piece can follow.
    known = {piece[:n]: (-math.inf, -1) for piece, _, _ in plain for n in range(2, len(piece))}
    # Of pieces spelled alike, the one with the best score and then the smallest id comes last and stays.
    known |= {piece: (score, i) for piece, score, i in sorted(plain, key=lambda p: (p[1], -p[2]))}
    in_bytes = (_BYTE_SCORE, -1)

    def segment(word: str) -> list[int]:
        end = len(word)
        totals, edges = [0.0] + [-math.inf] * end, [(0, 0)] * (end + 1)
        for first in range(end):
            before = totals[first]
            score, found = known.get(word[first], in_bytes)
            last = first + 1
            while True:
                if before + score > totals[last]:
                    totals[last], edges[last] = before + score, (first, found)
                last += 1
                if last > end or (piece := known.get(word[first:last])) is None:
                    break
                score, found = piece
        ids: list[int] = []
        while end:
            first, found = edges[end]
            ids += [found] if found >= 0 else [byte_ids[b] for b in reversed(word[first:end].encode())]
            end = first
        return ids[::-1]

    return segment


def encode(
    docs: DataFrame, vocabulary: DataFrame, text: str = "text", out: str = "piece_ids", frequent: int = 1 << 17
) -> DataFrame:
    """Add the array ``out`` of piece ids to ``docs``; a null or empty text has none.

    Up to ``frequent`` of the most common words are segmented once and
    broadcast to the tasks. The others are segmented where they stand, so
    neither a text nor a table that grows with the corpus leaves its task.
    """
    texts = docs.select(F.col(text).alias("text"))
    # Counting fills the executors' memory with words, so texts reach Python in small batches meanwhile.
    with batches_of(docs.sparkSession, 500):
        counts = staged(
            texts.mapInArrow(_count_repeated, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")),
            "piece-words",
        )
    top = segment_words(_frequent_words(counts, frequent), vocabulary).select("word", "ids").toArrow()
    id_lists = pa.list_(pa.int32())
    known = pa.concat_arrays([pa.array([], pa.string()), *top["word"].chunks])
    known_ids = pa.concat_arrays([pa.array([], id_lists), *(c.cast(id_lists) for c in top["ids"].chunks)])
    del top
    segment = word_segmenter(vocabulary)

    def ids_of(texts: pa.Array) -> pa.Array:
        starts, words = _cut(texts)
        source = pc.index_in(words.dictionary, value_set=known)
        rare = words.dictionary.filter(pc.is_null(source))
        source = source.fill_null(-1).to_numpy().astype(np.int64)
        source[source < 0] = len(known) + np.arange(len(rare))
        rare_ids = pa.array([segment(word.as_py()) for word in rare], id_lists)
        spelled = pa.concat_arrays([known_ids, rare_ids]).take(pa.array(source[words.indices.to_numpy()]))
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(spelled).to_numpy())])[starts]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spelled.flatten())

    @F.arrow_udf("array<int>")
    def look_up(texts: pa.Array) -> pa.Array:
        parts = [ids_of(texts[at : at + _PORTION]) for at in range(0, len(texts), _PORTION)]
        return pa.concat_arrays([pa.array([], id_lists), *(part.cast(id_lists) for part in parts)])

    return docs.select(*[docs[c] for c in docs.columns if c != out], look_up(docs[text]).alias(out))


def decode(ids: Column, vocabulary: DataFrame) -> Column:
    """The text that ``encode`` turned into ``ids``; null gives an empty text."""
    pieces = {
        r["id"]: bytes([int(r["piece"][3:5], 16)]) if r["is_byte"] else r["piece"].replace(MARK, " ").encode()
        for r in vocabulary.collect()
    }

    @F.pandas_udf("string")
    def spell(values: pd.Series) -> pd.Series:
        return pd.Series(
            [b"".join([pieces[i] for i in v]).decode() if v is not None else "" for v in values], dtype=object
        )

    return spell(ids)
