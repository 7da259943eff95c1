"""Packed sequences hold every document's ids, and no packing needs fewer of them."""

from __future__ import annotations

import os
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import sequences

TEXTS = [
    None, "", "  \n", "one", "one", "Don't. It's O'Neil's rock'n'roll", "Straße ÀÉ É́ é ×÷ ªº", "a,b;c... #tag 12,5 3rd",
    "日本語 text 😀!", "<|endoftext|> <b>x</b> <|ENDOFTEXT|>", "x y\x1cz\x85q", "x" * 5_000, " " * 1_000_000, "many words " * 3_000,
]


def fewest(sizes: tuple[int, ...], capacity: int) -> int:
    """Fewest sequences, by trying every choice."""

    @cache
    def rest(left: tuple[int, ...]) -> int:
        if not left:
            return 0
        best = len(left)
        for chosen in range(1 << (len(left) - 1)):
            taken = [left[0], *(s for i, s in enumerate(left[1:]) if chosen >> i & 1)]
            if sum(taken) <= capacity:
                best = min(best, 1 + rest(tuple(s for i, s in enumerate(left[1:]) if not chosen >> i & 1)))
        return best

    return rest(tuple(sorted(sizes, reverse=True)))


def unfold(packing) -> dict[int, list[tuple[int, int]]]:
    """(offset, size) of the pieces in each sequence; fails where the runs leave ranks out."""
    ends = Counter()
    runs = sorted(packing.runs)
    found: dict[int, list[tuple[int, int]]] = {}
    for at, (size, rank, copies, first, offset) in enumerate(runs):
        assert rank == ends[size]
        end = runs[at + 1][1] if at + 1 < len(runs) and runs[at + 1][0] == size else packing.ranks[size]
        for nth in range(end - rank):
            found.setdefault(first + nth // copies, []).append((offset + nth % copies * size, size))
        ends[size] = end
    return found


def test_fixed_sets_never_cost_a_sequence():
    draw = random.Random(4)
    fixed = 0
    for _ in range(300):
        capacity = draw.randint(3, 30)
        low = draw.randint(1, capacity // 3)
        sizes = [draw.randint(low, capacity) for _ in range(draw.randint(0, 9))]
        packing = sequences._Packing(Counter(sizes), capacity)
        packing.reduce()
        fixed += packing.sequences
        assert packing.sequences + fewest(tuple(packing.left.elements()), capacity) == fewest(tuple(sizes), capacity)
    assert fixed > 500


def test_runs_place_each_piece_once_without_gaps():
    draw = random.Random(5)
    for _ in range(300):
        capacity = draw.randint(1, 80)
        counts = Counter({draw.randint(1, capacity): draw.choice([1, 2, 7, 1000]) for _ in range(draw.randint(0, 30))})
        packing = sequences.plan_sequences(dict(counts), capacity)
        found = unfold(packing)
        assert Counter(size for parts in found.values() for _, size in parts) == counts
        assert sorted(found) == list(range(packing.sequences))
        for parts in found.values():
            end = 0
            for offset, size in sorted(parts):
                assert offset == end
                end += size
            assert end <= capacity


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 4 else None, t, "x", 1) for i, t in enumerate(TEXTS)]
    rows.append((2**53 + 1, "large id", "x", 1))
    return spark.createDataFrame(rows, "doc_id long, text string, offset string, piece int")


def test_documents_come_back_from_their_sequences(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        plain = Tokenizer.from_str(file.read())
    pieces = sequences.token_pieces(docs, length=64)
    found: dict[int | None, dict[int, np.ndarray]] = {}
    placed = sequences.place_pieces(pieces, capacity=64)
    starts = {(r.sequence_id, r.offset): (r.doc_id, r.start) for r in placed.collect()}
    for row in sequences.packed_sequences(placed).collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == sum(row.lengths) <= 64
        ends = np.cumsum(row.lengths)
        for doc, part, end in zip(row.doc_ids, np.split(ids, ends[:-1]), ends):
            same, start = starts.pop((row.sequence_id, int(end) - len(part)))
            assert same == doc
            found.setdefault(doc, {})[start] = part
    assert not starts
    for row in docs.collect():
        parts = [part for _, part in sorted(found[row.doc_id].items())]
        assert all(len(part) == 64 for part in parts[:-1])
        assert np.concatenate(parts).tolist() == [*plain.encode(row.text or "", add_special_tokens=False).ids, 0]


def test_empty_tables_and_wrong_lengths(spark, docs):
    assert sequences.place_pieces(sequences.token_pieces(docs.limit(0))).count() == 0
    with pytest.raises(Exception, match="lengths must lie"):
        sequences.place_pieces(spark.createDataFrame([(9,)], "length int"), capacity=8)
