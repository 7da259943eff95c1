"""Whole documents packed into as few token sequences as possible.

Pieces of equal length are interchangeable, so the packing of a corpus of any
size depends only on how many pieces there are of each length. Spark counts
them, the packing is worked out once from these counts as runs of alike
sequences, and every piece then finds its place by its number among the pieces
of its length. No pool or task boundary leaves sequences half full.

The runs come from Martello and Toth's reduction: where one small set of
pieces provably dominates every other set that could share a sequence with the
longest piece, it is fixed for good. What remains is packed best fit first.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from tidemark.llm.staging import staged

PIECES = "doc_id long, piece int, start long, length long, ids binary"

_KNOWN_PARTS = 600_000
_PART_BYTES = 48

# A word of Latin letters, perhaps with one mark behind it. Apostrophes can start
# a token with letters, and angle brackets a control token, so they are left out.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([!-&(-/:;=?@]?)")


class _WordIds(dict):
    """Token ids of the parts of texts between white space, as little-endian 32-bit numbers.

    The tokenizer never joins text across white space, nor letters with marks,
    so the ids of a text are those of its parts, and each part is worked out once.
    Plain words, which are most, go straight to the merging model: spelling them
    in its alphabet is a fixed replacement per letter.
    """

    def __init__(self, model: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(model)
        self.merge = self.tokenizer.model.tokenize
        letters = [chr(code) for code in range(0x41, 0x100) if _PLAIN_WORD.fullmatch(chr(code))]
        self.spelling = str.maketrans({letter: self._spelled(letter) for letter in letters})

    def _spelled(self, letter: str) -> str:
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(letter))
        return "".join(part for part, _ in parts)

    def __missing__(self, part: bytes) -> bytes:
        text = part.decode(errors="replace")
        if plain := _PLAIN_WORD.fullmatch(text):
            word, mark = plain.groups()
            tokens = self.merge(word.translate(self.spelling))
            ids = [token.id for token in (tokens + self.merge(mark) if mark else tokens)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        found = array("I", ids).tobytes()
        if len(part) <= _PART_BYTES:
            if len(self) >= _KNOWN_PARTS:
                self.clear()
            self[part] = found
        return found

    def of(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def _word_ids(model: str) -> _WordIds:
    return _WordIds(model)


def token_pieces(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    tokenizer_file: str | None = None,
    length: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Each document's token ids followed by ``end_id``, cut only where they exceed ``length``.

    One row per piece: ``ids`` are little-endian 32-bit numbers, ``start`` counts
    the document's ids before the piece. Null and empty texts are one piece with
    ``end_id`` alone; repeated rows are repeated. ``tokenizer_file`` must keep
    white space out of its tokens; it defaults to ``word_bpe_49k.json`` in the
    folder TOKENIZER_DIR.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = _word_ids(model)
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, len(batch), 1000)):
                rows, numbers, starts, lengths, cuts = [], [], [], [], []
                for row, value in enumerate(part.column("text").to_pylist()):
                    ids = word_ids.of(value or b"") + end
                    for number, at in enumerate(range(0, len(ids), 4 * length)):
                        rows.append(row)
                        numbers.append(number)
                        starts.append(at // 4)
                        cuts.append(ids[at : at + 4 * length])
                        lengths.append(len(cuts[-1]) // 4)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id").take(pa.array(rows, pa.int64())),
                        pa.array(numbers, pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(cuts, pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    texts = docs.selectExpr(f"cast(`{key}` as long) as id", f"cast(`{text}` as binary) as text")
    return texts.mapInArrow(cut, PIECES)


class _Packing:
    """Runs of alike sequences that take pieces of equal length.

    A run says that from the ``rank``-th piece of ``size`` on, ``copies`` pieces
    each go into the sequences from ``first`` on, at ``offset``.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = Counter({size: n for size, n in counts.items() if n})
        self.sizes = sorted(self.left)
        self.capacity = capacity
        self.sequences = 0
        self.ranks: Counter = Counter()
        self.runs: list[tuple[int, int, int, int, int]] = []

    def _put(self, size: int, copies: int, first: int, sequences: int, offset: int) -> None:
        self.runs.append((size, self.ranks[size], copies, first, offset))
        self.ranks[size] += copies * sequences
        self.left[size] -= copies * sequences
        if not self.left[size]:
            del self.left[size]
            del self.sizes[bisect_left(self.sizes, size)]

    def _smallest(self, above: int, how_many: int, without: int) -> list[int]:
        """The smallest remaining pieces longer than ``above``, one piece of ``without`` set aside."""
        found: list[int] = []
        for size in self.sizes[bisect_left(self.sizes, above + 1) :]:
            found += [size] * min(self.left[size] - (size == without), how_many - len(found))
            if len(found) == how_many:
                break
        return found

    def _largest(self, room: int, used: list[int]) -> int | None:
        """The longest remaining piece that fits into ``room``, those in ``used`` set aside."""
        for at in range(bisect_left(self.sizes, room + 1) - 1, -1, -1):
            if self.left[self.sizes[at]] > used.count(self.sizes[at]):
                return self.sizes[at]
        return None

    def dominating_set(self, size: int) -> list[int] | None:
        """Pieces to share a sequence with one of ``size`` such that no other choice is better; None if unproven.

        A set dominates another if the other's pieces can be laid into the room
        of its own, several into one where they fit.
        """
        room = self.capacity - size
        second = self._largest(room, [size])
        if second is None:
            return [size]
        shortest = self._smallest(0, 3, size)
        if second == room or sum(shortest[:2]) > room or len(shortest) < 2:
            return [size, second]
        if len(shortest) == 3 and sum(shortest) <= room:
            return None
        # At most two more pieces fit, and the longest of them is ``second``.
        third = self._largest(room - second, [size, second])
        if third is None:
            return None
        rivals = self._smallest(third, 2, size)
        return [size, second, third] if len(rivals) < 2 or sum(rivals) > room else None

    def reduce(self) -> None:
        """Fix all dominating sets, longest piece first, until none is left."""
        found = True
        while found:
            found = False
            for size in reversed(self.sizes.copy()):
                while self.left[size] and (chosen := self.dominating_set(size)):
                    # It stays dominating while its pieces last: fewer pieces are fewer rivals.
                    shares = Counter(chosen)
                    sequences = min(self.left[one] // copies for one, copies in shares.items())
                    offset = 0
                    for one, copies in shares.items():
                        self._put(one, copies, self.sequences, sequences, offset)
                        offset += one * copies
                    self.sequences += sequences
                    found = True

    def best_fit(self) -> None:
        """Place what is left, longest first, each piece where the least room remains."""
        rooms: list[int] = []
        partly: dict[int, list[tuple[int, int]]] = defaultdict(list)

        def leave(room: int, first: int, sequences: int) -> None:
            if room and sequences:
                if not partly[room]:
                    insort(rooms, room)
                partly[room].append((first, sequences))

        while self.sizes:
            size = self.sizes[-1]
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                first, sequences = partly[room].pop()
                if not partly[room]:
                    del rooms[at]
            else:
                room, first = self.capacity, self.sequences
                sequences = -(-self.left[size] // (room // size))
                self.sequences += sequences
            copies = min(room // size, self.left[size])
            full = min(sequences, self.left[size] // copies)
            self._put(size, copies, first, full, self.capacity - room)
            leave(room - size * copies, first, full)
            leave(room, first + full, sequences - full)


def plan_sequences(counts: dict[int, int], capacity: int) -> _Packing:
    """The packing of ``counts[size]`` pieces of each size into sequences of ``capacity``."""
    packing = _Packing(counts, capacity)
    packing.reduce()
    packing.best_fit()
    return packing


def place_pieces(pieces: DataFrame, length: str = "length", capacity: int = 2048) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each, packed into as few sequences as possible.

    Offsets leave no gap. ``length`` must lie between 1 and ``capacity`` in every
    row. Columns named like the two new ones are replaced. The driver gets one
    count per length, at most ``capacity`` of them.
    """
    rows = pieces.drop("sequence_id", "offset")
    rows = rows.select(F.struct("*").alias("row"), F.col(length).cast("int").alias("size"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number this task's pieces of each length."""
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            sizes = batch.column("size").to_numpy(zero_copy_only=False)
            if len(sizes) and not (sizes.min() >= 1 and sizes.max() <= capacity):
                raise ValueError(f"lengths must lie between 1 and {capacity}")
            order = np.argsort(sizes, kind="stable")
            here = np.bincount(sizes, minlength=capacity + 1)
            nth = np.empty(len(sizes), np.int64)
            nth[order] = np.arange(len(sizes)) - np.repeat(np.cumsum(here) - here, here)
            nth += seen[sizes]
            seen += here
            new = [pa.array(np.full(len(sizes), task, np.int32)), pa.array(nth)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], ["row", "size", "task", "nth"])

    schema = StructType([*rows.schema, StructField("task", IntegerType()), StructField("nth", LongType())])
    numbered = staged(rows.mapInArrow(number, schema), "sequence-pieces")
    per_task = numbered.groupBy("size", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = staged(per_task.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "sequence-counts")
    counts = {row["size"]: row["n"] for row in per_task.groupBy("size").agg(F.sum("n").alias("n")).collect()}

    runs = np.array(sorted(plan_sequences(counts, capacity).runs), np.int64).reshape(-1, 5)
    starts = (runs[:, 0] << 48) + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = runs[np.searchsorted(starts, (size.to_numpy(np.int64) << 48) + rank.to_numpy(), "right") - 1]
        nth = rank.to_numpy() - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 3] + nth // run[:, 2], "offset": run[:, 4] + nth % run[:, 2] * run[:, 0]})

    placed = numbered.join(per_task.drop("n"), ["size", "task"])
    placed = placed.select("row", place("size", F.col("before") + F.col("nth")).alias("place"))
    return placed.select("row.*", "place.*")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """One row per sequence: its ``ids``, and the ``doc_ids`` and ``lengths`` of its pieces in order.

    ``placed`` are the pieces of ``token_pieces`` with their places. A sequence
    holds at most its capacity in pieces, so no group grows with the input.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda ids, part: F.concat(ids, part)).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )
