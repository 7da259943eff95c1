"""Near-duplicate vectors by cosine, screened with 8-bit products.

Vectors of one label are dealt into blocks, and each pair of blocks is one
tile. In a tile every pair is first compared on 8-bit codes. Each vector's
quantisation error is known, which bounds how far the coded cosine can be off;
only pairs that may reach the threshold are computed again in double
precision. Tiles report counts and one edge per vector, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.staging import staged

_SLAB = 256  # rows compared at once in a tile


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest part first avoids overflow."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit rows, their scale, the error's length and the coded row's length."""
    scale = np.abs(units).max(1) / 127
    codes = np.rint(units / scale[:, None]).astype(np.int8)
    coded = codes * scale[:, None]
    return codes, scale, np.linalg.norm(units - coded, axis=1), np.linalg.norm(coded, axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float):
    """Yield (row numbers in ``left``, in ``right``) of unit rows with a cosine of at least ``threshold``.

    With x = x' + e and y = y' + f, where x' and y' are the coded rows,
    xy - x'y' = ey + x'f, so the coded cosine is off by at most |e| + |x'||f|.
    """
    codes, scale, error, length = quantised(left)
    others, other_scale, other_error, _ = quantised(right)
    # Sums of 8-bit products are whole numbers that float32 holds exactly up to 1,000 columns.
    kind = np.float32 if left.shape[1] <= 1000 else np.float64
    others = others.astype(kind).T
    for start in range(0, len(left), _SLAB):
        part = slice(start, start + _SLAB)
        coded = (codes[part].astype(kind) @ others) * scale[part, None] * other_scale
        bound = error[part, None] + length[part, None] * other_error + 1e-6
        rows, cols = np.nonzero(coded + bound >= threshold)
        for at in range(0, len(rows), 1 << 16):
            i, j = rows[at : at + (1 << 16)] + start, cols[at : at + (1 << 16)]
            hit = np.einsum("ij,ij->i", left[i], right[j]) >= threshold
            yield i[hit], j[hit]


def _joined(low: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Lower the group numbers ``low`` until both ends of every link share one."""
    while True:
        a, b = low[one], low[other]
        if (a == b).all():
            return low
        least = np.minimum(a, b)
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)
        while (low[low] != low).any():
            low = low[low]


def _compare(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of each vector within one tile, and the smallest id that they lead to."""
    i, j = rows["i"].iloc[0], rows["j"].iloc[0]
    rows = rows.sort_values("id", ignore_index=True)
    units = unit_rows(np.stack(rows["vector"]).astype(np.float64))
    own, copies, ids = rows["own"].to_numpy(), rows["copies"].to_numpy(), rows["id"].to_numpy()
    left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
    links, low = np.zeros(len(rows), np.int64), np.arange(len(rows))
    if len(left) and len(right):
        for a, b in close_pairs(units[left], units[right], threshold):
            a, b = left[a], right[b]
            if i == j:
                a, b = a[a < b], b[a < b]
            links += np.bincount(a, copies[b], len(rows)).astype(np.int64)
            links += np.bincount(b, copies[a], len(rows)).astype(np.int64)
            low = _joined(low, a, b)
    met = links > 0
    return pd.DataFrame({"id": ids[met], "links": links[met], "low": ids[low[met]]})


def near_duplicate_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    threshold: float = 0.98,
    block: int = 2048,
) -> DataFrame:
    """(id, n_links, component) for each row with an id.

    Rows are linked if their labels and lengths are equal and their cosine is
    at least ``threshold``; ``component`` is the smallest id that links lead
    to. Rows whose label or vector is null, or whose vector is empty, zero or
    holds a null or non-finite number, link with nothing. Equal vectors are
    compared once and counted as often as they occur. Every pair of different
    vectors of a label is compared, so work grows with the square of a
    label's size, spread over tiles of at most about ``block`` vectors a side.
    """
    rows = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")
    ).where("id is not null")
    number = F.col("vector")
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & (F.size(number) > 0) & finite & F.exists(number, lambda x: x != 0)
    texts = staged(
        rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")),
        "vector-classes",
    )
    sizes = texts.groupBy("label", F.size("vector").alias("width")).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    tiles = (
        texts.withColumn("width", F.size("vector"))
        .join(sizes, ["label", "width"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "label",
            "width",
            F.least("own", "other").alias("i"),
            F.greatest("own", "other").alias("j"),
            "own",
            F.col("first").alias("id"),
            "copies",
            "vector",
        )
    )
    found = staged(
        tiles.groupBy("label", "width", "i", "j").applyInPandas(
            lambda tile: _compare(tile, threshold), "id long, links long, low long"
        ),
        "vector-links",
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "first")
    groups = components(found, "id", "low").withColumnRenamed("node", "first")
    classes = texts.join(links, "first", "left").join(groups, "first", "left").select(
        "label",
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component"),
    )
    linked = rows.where(usable).join(classes, ["label", "vector"]).select("id", "n_links", "component")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component")
    )
    return linked.unionByName(alone)
