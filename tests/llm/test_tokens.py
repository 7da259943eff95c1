"""Packed rows and subword pieces give back every text."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from tidemark.llm import packing, pieces

TEXTS = [
    None, "", " ", "one", "one", "Ünïcode ▁ mark ￿", "tabs\t\tand\nlines \r\n", "日本語 text 😀", "<|endoftext|> <0x41> <s>",
    "x" * 500, "many words " * 9_000, "a  b   c ",
    "a" + " " * 1_000_000 + "\n" * 1_000_000 + "b",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, _hash string, _extras int")


def test_packed_rows_give_back_all_tokens(docs):
    packed = packing.pack_documents(docs, length=64)
    for row in packed.collect():
        ids, positions = np.frombuffer(row.ids, np.uint16), np.frombuffer(row.positions, np.uint16)
        assert len(ids) == len(positions) == 64 and row.segment_ends[-1] == row.n_tokens
        starts = [0, *row.segment_ends]
        assert all((positions[a:b] == np.arange(b - a)).all() for a, b in zip(starts, [*row.segment_ends, 64]))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    plain = tiktoken.Encoding("own", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found: dict[int, list[int]] = {}
    for row in packing.unpack_ids(packed).orderBy("doc_id", "offset").collect():
        assert row.offset == len(found.setdefault(row.doc_id, []))
        found[row.doc_id] += row.ids
    assert set(found) == {i for i, t in enumerate(TEXTS) if t}
    assert all(ids[-1] == 50256 and plain.decode(ids[:-1]) == TEXTS[i] for i, ids in found.items())
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_best_fit_equals_a_plain_search():
    draw = random.Random(2)
    for _ in range(200):
        length = draw.randint(1, 70)
        sizes = [draw.randint(1, length) for _ in range(draw.randint(0, 60))]
        rooms: list[int] = []
        for size in sorted(sizes, reverse=True):
            fits = [room for room in rooms if room >= size]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else length) - size)
        rows = packing.best_fit(sizes, length)
        assert sorted(i for row in rows for i in row) == list(range(len(sizes)))
        assert sorted(length - sum(sizes[i] for i in row) for row in rows) == sorted(rooms)


def test_pieces_decode_to_the_text(spark, docs):
    vocabulary = pieces.read_vocabulary(spark)
    for frequent in (1 << 18, 2):
        encoded = pieces.encode(docs, vocabulary, frequent=frequent)
        assert encoded.columns == [*docs.columns, "piece_ids"]
        rows = encoded.select("doc_id", "piece_ids", pieces.decode(encoded.piece_ids, vocabulary).alias("back")).collect()
        assert {r.doc_id: r.back for r in rows} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert pieces.encode(docs.limit(0), vocabulary).count() == 0


def test_best_path_equals_all_paths(spark):
    known = {"a": -3.0, "b": -3.5, "ab": -5.0, "ba": -4.0, "aba": -9.0, "bab": -7.2}
    vocabulary = spark.createDataFrame([(p, i, s, False) for i, (p, s) in enumerate(known.items())], "piece string, id int, score double, is_byte boolean")

    def best(word):
        if not word:
            return 0.0, []
        options = [(known[word[:n]] + best(word[n:])[0], [list(known).index(word[:n]), *best(word[n:])[1]]) for n in range(1, 4) if word[:n] in known]
        return max(options)

    words = ["a", "ab", "bab", "abab", "babab", "aabba"]
    rows = pieces.segment_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long"), vocabulary).collect()
    for row in rows:
        total = sum(list(known.values())[i] for i in row.ids)
        assert "".join(list(known)[i] for i in row.ids) == row.word and abs(total - best(row.word)[0]) < 1e-9
    assert len(rows) == len(words)


def test_rare_words_get_the_ids_of_the_lattice(spark):
    # Words made up for the test: known and unknown letters, digits, signs, marks and bytes.
    draw = random.Random(5)
    words = {"".join(draw.choices(" aeinrstlo▁é日😀0_-\n", k=draw.randint(1, 24))) for _ in range(300)} | {" the", "information", " x" * 20}
    vocabulary = pieces.read_vocabulary(spark)
    alike = spark.createDataFrame([("re", 90_001, -1.0, False), ("re", 90_000, -1.0, False), ("s", 90_002, -99.0, False)], vocabulary.schema)
    for known in (vocabulary, vocabulary.union(alike)):
        segment = pieces.word_segmenter(known)
        rows = pieces.segment_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long"), known).collect()
        assert {r.word: r.ids for r in rows} == {w: segment(w) for w in words}


def test_texts_are_encoded_where_they_are_read(spark, docs):
    encoded = pieces.encode(docs, pieces.read_vocabulary(spark))
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "Exchange" not in plan and "Join" not in plan


def test_large_ids_survive_next_to_missing_ones(spark):
    docs = spark.createDataFrame([(2**53 + 1, "a"), (None, "b"), (2**62 + 3, "c")], "doc_id long, text string").coalesce(1)
    found = packing.unpack_ids(packing.pack_documents(docs)).collect()
    assert {r.doc_id for r in found} == {2**53 + 1, None, 2**62 + 3}
