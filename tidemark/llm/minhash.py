"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents with equal shingle sets are one text and go on as one. Signatures
cut into bands bring similar texts into common buckets. In each bucket all
texts are compared with one hub, the text that shares most buckets with
others; only those the hub did not link meet each other. A comparison reads
the two signatures batch by batch and stops as soon as the posterior chance
of reaching the threshold is negligible. Survivors are confirmed on their
full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.staging import staged

BANDS = 25
ROWS = 5
HASHES = BANDS * ROWS
_BASE = 0x9E3779B97F4A7C15
_WORD = 2**64


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    up = np.full(1 << bits, _BASE, np.uint64)
    down = np.full(1 << bits, pow(_BASE, -1, _WORD), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@cache
def _random(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, _WORD, count, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _spaces() -> np.ndarray:
    space = np.zeros(256, bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    return space


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words.

    Words are what lies between ASCII white space, A-Z lower-cased. A text
    with fewer words has one shingle, the whole sequence; a text without any
    has none.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~_spaces()[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    first, end = edges[::2], edges[1::2]
    if not len(first):
        return np.zeros(0, np.uint64)
    up, down = _powers(max(16, len(raw).bit_length()))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_random(256, 1)[raw] * up[: len(raw)], out=total[1:])
    each = _mixed((total[end] - total[first]) * down[first])
    size = min(words, len(each))
    joined = np.zeros(len(each) - size + 1, np.uint64)
    for i in range(size):
        joined = joined * np.uint64(_BASE) + each[i : len(each) - size + 1 + i]
    return np.unique(_mixed(joined + np.uint64(size)))


def signature(found: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each of HASHES hash functions."""
    factors = (_random(HASHES, 2) >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
    shifts = (_random(HASHES, 3) >> np.uint64(32)).astype(np.uint32)[:, None]
    short = (found >> np.uint64(32)).astype(np.uint32)
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 1024):
        part = short[None, start : start + 1024] * factors
        part ^= shifts
        np.minimum(low, part.min(1), out=low)
    return low


def _sign(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    weight = _random(BANDS * ROWS, 4).reshape(BANDS, ROWS)
    for batch in batches:
        rows = []
        for doc, text in zip(batch["id"], batch["text"]):
            found = shingles(text, words)
            if not len(found):
                rows.append((doc, 0, 0, 0, None, None))
                continue
            low = signature(found)
            bands = _mixed((low.reshape(BANDS, ROWS).astype(np.uint64) * weight).sum(1))
            bands = _mixed(bands + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)
            whole = np.array([found.sum(), np.bitwise_xor.reduce(_mixed(found))], np.uint64)
            rows.append(
                (doc, len(found), *whole.astype(np.int64).tolist(), bands, low.astype(np.uint16).tobytes())
            )
        yield pd.DataFrame(rows, columns=["id", "n", "sum", "xor", "bands", "sig"])


@cache
def least_matches(threshold: float, batch: int, miss: float) -> tuple[int, ...]:
    """After each batch of hashes, the matches below which a pair is given up.

    With a uniform prior the similarity after m matches in n hashes follows
    Beta(m + 1, n - m + 1); a pair is given up if the chance of reaching
    ``threshold`` is under ``miss``.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    needed = []
    for n in range(batch, HASHES + 1, batch):
        m = np.arange(n + 1)[:, None]
        density = m * np.log(grid) + (n - m) * np.log1p(-grid)
        density = np.exp(density - density.max(1, keepdims=True))
        chance = density[:, grid >= threshold].sum(1) / density.sum(1)
        needed.append(int(np.argmax(chance >= miss)))
    return tuple(needed)


def plausible(a: np.ndarray, b: np.ndarray, needed: tuple[int, ...]) -> np.ndarray:
    """Row numbers of the signature pairs that stay possible through every batch."""
    batch = HASHES // len(needed)
    alive = np.arange(len(a))
    matches = np.zeros(len(a), np.int32)
    for i, least in enumerate(needed):
        part = slice(i * batch, (i + 1) * batch)
        matches = matches + (a[alive, part] == b[alive, part]).sum(1)
        keep = matches >= least
        alive, matches = alive[keep], matches[keep]
    return alive


def _signatures(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint16).reshape(-1, HASHES)


def _full_sets(docs: DataFrame, needed: DataFrame, words: int) -> DataFrame:
    """(id, set): the whole shingle sets of the documents named in ``needed``."""

    @F.pandas_udf("array<long>")
    def full_set(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t, words).astype(np.int64) for t in texts])

    return staged(docs.join(needed, "id").select("id", full_set("text").alias("set")), "minhash-sets")


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (one, other) whose full shingle sets reach the similarity, in whole numbers."""
    needed = pairs.select(F.explode(F.array("one", "other")).alias("id")).distinct()
    sets = _full_sets(docs, needed, words)
    side = lambda name: sets.select(F.col("id").alias(name), F.col("set").alias(f"{name}_set"))
    both = F.size(F.array_intersect("one_set", "other_set"))
    return (
        pairs.join(side("one"), "one")
        .join(side("other"), "other")
        .select("one", "other", both.alias("both"), (F.size("one_set") + F.size("other_set")).alias("sum"))
        .where(100 * F.col("both") >= percent * (F.col("sum") - F.col("both")))
        .select("one", "other")
    )


def _hub_pairs(shared: DataFrame, hubs: DataFrame, signs: DataFrame, needed: tuple[int, ...]) -> DataFrame:
    """Pairs of a text and its bucket's hub that the signatures leave possible."""
    pairs = (
        shared.join(hubs, "bucket")
        .where("id != hub")
        .select(F.col("id").alias("one"), F.col("hub").alias("other"))
        .distinct()
    )
    signed = pairs.join(signs.select(F.col("id").alias("one"), F.col("sig").alias("a")), "one").join(
        signs.select(F.col("id").alias("other"), F.col("sig").alias("b")), "other"
    )

    def prune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                alive = plausible(_signatures(batch["a"]), _signatures(batch["b"]), needed)
                yield batch[["one", "other"]].iloc[alive]

    return signed.mapInPandas(prune, "one long, other long")


def _possible_pairs(rows: pd.DataFrame, needed: tuple[int, ...]) -> Iterator[tuple[int, np.ndarray]]:
    """For each text of a tile's one side, those of the other that it may be linked to, as row numbers.

    Texts of one component are left out, as are pairs that meet in an earlier band.
    """
    i, j, band = (int(rows[name].iloc[0]) for name in ("i", "j", "band"))
    loose, own, part, ids = (rows[name].to_numpy() for name in ("loose", "own", "part", "id"))
    signs = _signatures(rows["sig"])
    before = signs[:, : band * ROWS].reshape(len(rows), band, ROWS)
    right = np.flatnonzero(~loose if j < 0 else loose & (own == j))
    for k in np.flatnonzero(loose & (own == i)):
        open_ = right[(part[right] != part[k]) & ((ids[right] > ids[k]) | (j != i))]
        hits = open_[plausible(np.broadcast_to(signs[k], (len(open_), HASHES)), signs[open_], needed)]
        yield k, hits[~(before[hits] == before[k]).all(2).any(1)]


def _involved(rows: pd.DataFrame, needed: tuple[int, ...]) -> pd.DataFrame:
    """The texts of a tile that have a possible pair there."""
    found = np.zeros(len(rows), bool)
    for k, hits in _possible_pairs(rows, needed):
        found[hits] = True
        found[k] |= len(hits) > 0
    return rows[found]


def _tile_links(rows: pd.DataFrame, needed: tuple[int, ...], percent: int) -> pd.DataFrame:
    """Links that connect all texts of a tile which reach the similarity on their full sets."""
    sets, ids = rows["set"].tolist(), rows["id"].to_numpy()
    sizes = np.array([len(found) for found in sets])
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    places = np.split(places, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(values), bool)
    group = np.arange(len(rows))
    links = []
    for k, hits in _possible_pairs(rows, needed):
        hits = hits[group[hits] != group[k]]
        if not len(hits):
            continue
        marked[places[k]] = True
        both = np.array([np.count_nonzero(marked[places[h]]) for h in hits])
        marked[places[k]] = False
        for h in hits[100 * both >= percent * (sizes[k] + sizes[hits] - both)]:
            if group[h] != group[k]:
                group[group == group[h]] = group[k]
                links.append((ids[k], ids[h]))
    return pd.DataFrame(links, columns=["one", "other"]).astype("int64")


def _unsettled_links(
    shared: DataFrame,
    hubs: DataFrame,
    joined: DataFrame,
    signs: DataFrame,
    docs: DataFrame,
    words: int,
    percent: int,
    needed: tuple[int, ...],
    block: int,
) -> DataFrame:
    """Links between texts that share a bucket, but no component after the hubs' comparisons.

    Texts outside the component of their bucket's hub meet each other and the
    hub's component, in tiles of at most about ``block`` texts and ``block``
    times 4,096 shingles a side. Full sets travel only for texts that the
    signatures leave possible, and no tile reports more links than texts.
    """
    part = lambda name: joined.select(F.col("node").alias(name), F.col("component").alias(f"{name}_part"))
    placed = staged(
        shared.join(hubs, "bucket")
        .join(part("id"), "id", "left")
        .join(part("hub"), "hub", "left")
        .select(
            "bucket",
            "band",
            "id",
            "n",
            F.coalesce("id_part", "id").alias("part"),
            (F.coalesce("id_part", "id") != F.coalesce("hub_part", "hub")).alias("loose"),
        ),
        "minhash-placed",
    )

    def blocks(side: Column) -> Column:
        shingles = F.coalesce(F.sum(F.when(side, F.col("n"))), F.lit(0))
        return F.ceil(F.greatest(F.count_if(side) / block, shingles / (block * 4096))).cast("int")

    sizes = staged(
        placed.groupBy("bucket")
        .agg(
            blocks(F.col("loose")).alias("loose_n"),
            blocks(~F.col("loose")).alias("tied_n"),
            F.count_if("loose").alias("loose"),
            F.count("*").alias("all"),
        )
        .where("loose > 0 and all > 2")  # the hub has met every text of its bucket
        .drop("loose", "all"),
        "minhash-sizes",
    )
    own = F.pmod(F.xxhash64("id"), F.when(F.col("loose"), F.col("loose_n")).otherwise(F.col("tied_n"))).cast("int")
    with_loose = F.transform(
        F.sequence(F.lit(0), F.col("loose_n") - 1),
        lambda j: F.struct(F.least("own", j).alias("i"), F.greatest("own", j).alias("j")),
    )
    with_tied = F.transform(
        F.sequence(F.lit(0), F.col("tied_n") - 1), lambda j: F.struct(F.col("own").alias("i"), (-1 - j).alias("j"))
    )
    from_tied = F.transform(
        F.sequence(F.lit(0), F.col("loose_n") - 1),
        lambda i: F.struct(i.alias("i"), (-1 - F.col("own")).alias("j")),
    )
    tiles = (
        placed.join(sizes, "bucket")
        .withColumn("own", own)
        .withColumn(
            "tile", F.explode(F.when(F.col("loose"), F.concat(with_loose, with_tied)).otherwise(from_tied))
        )
        .select("bucket", "band", "tile.i", "tile.j", "id", "part", "loose", "own")
        .join(signs.select("id", "sig"), "id")
    )
    tile = ["bucket", "i", "j"]
    involved = staged(
        tiles.groupBy(*tile).applyInPandas(lambda rows: _involved(rows, needed), tiles.schema), "minhash-involved"
    )
    sets = _full_sets(docs, involved.select("id").distinct(), words)
    return (
        involved.join(sets, "id")
        .groupBy(*tile)
        .applyInPandas(lambda rows: _tile_links(rows, needed, percent), "one long, other long")
    )


def near_duplicates(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    words: int = 5,
    percent: int = 80,
    miss: float = 1e-4,
    block: int = 512,
) -> DataFrame:
    """(id, n_shingles, component) for every document with an id.

    Documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` hundredths or more; a component is the
    smallest id that links lead to. Texts without words link with nothing.
    Rows with the same id must hold the same text; rows without an id have
    no result.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    signs = staged(
        texts.mapInPandas(
            lambda batches: _sign(batches, words),
            "id long, n int, sum long, xor long, bands array<long>, sig binary",
        ),
        "minhash-signatures",
    )
    same = ["n", "sum", "xor"]
    copies = staged(
        signs.where("n > 0").groupBy(same).agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1"),
        "minhash-copies",
    )
    classed = staged(
        signs.select("id", *same)
        .join(copies.drop("copies"), same, "left")
        .select("id", F.col("n").alias("n_shingles"), F.coalesce("first", "id").alias("first")),
        "minhash-classes",
    )
    firsts = signs.where("n > 0").join(classed.where("id = first").select("id").distinct(), "id")

    buckets = firsts.select("id", "n", F.posexplode("bands").alias("band", "bucket"))
    crowded = staged(buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "minhash-buckets")
    shared = staged(buckets.join(crowded, "bucket"), "minhash-shared")
    degrees = staged(shared.groupBy("id").agg(F.sum("size").alias("degree")), "minhash-degrees")
    hubs = staged(
        shared.join(degrees, "id")
        .groupBy("bucket")
        .agg(F.max(F.struct("degree", (-F.col("id")).alias("low"))).alias("top"))
        .select("bucket", (-F.col("top.low")).alias("hub")),
        "minhash-hubs",
    )
    needed = least_matches(percent / 100, 25, miss)
    signs = signs.select("id", "sig")
    linked = staged(
        _confirmed(staged(_hub_pairs(shared, hubs, signs, needed), "minhash-pairs"), texts, words, percent),
        "minhash-links",
    )
    joined = components(linked, "one", "other")
    more = staged(
        _unsettled_links(shared, hubs, joined, signs, texts, words, percent, needed, block), "minhash-links"
    )
    if not more.isEmpty():
        stars = joined.select(F.col("node").alias("one"), F.col("component").alias("other"))
        joined = components(stars.unionByName(more), "one", "other")
    return classed.join(joined.withColumnRenamed("node", "first"), "first", "left").select(
        "id", "n_shingles", F.coalesce("component", "first").alias("component")
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Of rows with the same id and text one stays at most. Different texts under
    one id are documents of their own, and of those alike the first by text
    stays. Rows without an id cannot be grouped and stay.
    """
    named = docs.where(F.col(key).isNotNull())
    if named.groupBy(key).count().where("count > 1").isEmpty():
        return _without_copies(docs, key, text, **settings)
    number = max(docs.columns, key=len) + "_number"
    ordered = named.dropDuplicates([key, text]).orderBy(F.col(key).cast("long"), text)
    numbered = staged(ordered.withColumn(number, F.monotonically_increasing_id()), "minhash-numbered")
    kept = _without_copies(numbered, number, text, **settings).drop(number)
    return kept.unionByName(docs.where(F.col(key).isNull()))


def _without_copies(docs: DataFrame, key: str, text: str, **settings) -> DataFrame:
    found = near_duplicates(docs, text=text, key=key, **settings)
    copies = found.where("id != component").select(F.col("id").alias("_copy"))
    return docs.join(copies, docs[key] == copies["_copy"], "left_anti")
