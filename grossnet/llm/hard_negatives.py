"""Hard negatives for embedding training, found with a multiway hyperplane tree.

Scores are inner products of integer vectors.  Each vector gets one more coordinate that
brings all of them to the same length; a higher score then is a shorter distance, and a
window of scores is an annulus around the anchor.

A node of the tree has several split points; a vector goes to the nearest of them.  Each
split point stores the least and greatest distance to the vectors below every sibling.
An annulus that cannot meet such a range, by the triangle inequality, eliminates that
sibling; the leaves that remain are searched exactly.  The split points come from a
bounded sample, the ranges from all vectors, so nothing is missed.

Anchors are taken in blocks.  Each search first reads the anchors' own leaves, whose best
scores narrow the windows for the search of all leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grossnet.llm.common import stored
from grossnet.llm.vectors import LARGEST, exact_product, integer_matrix, longest, pack, unpack

SCALE = 256
SAMPLE = 8192           # vectors from which split points are chosen
FANOUT = 8
LEAF_ROWS = 2000        # wanted; leaves grow once the sample cannot give more of them
BLOCK = 4096            # anchors searched at a time
CHUNK = 1024            # vectors scored at a time
ANY = np.iinfo(np.int64).max


class Tree:
    """``points[n]``: split points of node n; ``paths[leaf]``: (node, branch) from the root."""

    def __init__(self, sample: np.ndarray, leaves: int, greatest: float):
        self.greatest, self.points, self.ranges = greatest, [], {}
        self.branches: list[list[int]] = []             # per node: child node, or -1 - leaf
        self.paths = [()]
        held, whole = [np.unique(sample, axis=0)], [True]
        while len(self.paths) < leaves and any(whole):
            at = max((i for i, w in enumerate(whole) if w), key=lambda i: len(held[i]))
            if len(held[at]) < 2 * FANOUT:
                break
            points = self.spread_points(held[at])
            nearest = self.distances(points, held[at]).argmin(axis=0)
            node, path, rows = len(self.points), self.paths[at], held[at]
            self.points.append(points)
            self.branches.append([-1 - at, *range(-1 - len(self.paths), -len(self.paths) - len(points), -1)])
            if path:
                self.branches[path[-1][0]][path[-1][1]] = node
            parts = [(*path, (node, branch)) for branch in range(len(points))]
            self.paths[at], held[at] = parts[0], rows[nearest == 0]
            self.paths += parts[1:]
            held += [rows[nearest == branch] for branch in range(1, len(points))]
            whole += [True] * (len(points) - 1)

    def distances(self, points: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Distances (points, x) of vectors brought to equal length."""
        p, v = points.astype(float), x.astype(float)
        pp, vv = (p * p).sum(axis=1)[:, None], (v * v).sum(axis=1)
        rest = [np.sqrt(np.maximum(self.greatest - squares, 0)) for squares in (pp, vv)]
        return np.sqrt(np.maximum(pp + vv - 2 * p @ v.T + (rest[0] - rest[1]) ** 2, 0))

    def spread_points(self, x: np.ndarray) -> np.ndarray:
        """Each next split point is the vector farthest from those already chosen."""
        chosen = [0]
        far = self.distances(x[:1], x)[0]
        while len(chosen) < FANOUT:
            chosen.append(int(far.argmax()))
            far = np.minimum(far, self.distances(x[chosen[-1:]], x)[0])
        return x[chosen]

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        leaf, waiting = np.zeros(len(x), np.int32), [(0, np.arange(len(x)))] if self.points else []
        while waiting:
            node, rows = waiting.pop()
            nearest = self.distances(self.points[node], x[rows]).argmin(axis=0)
            for branch, child in enumerate(self.branches[node]):
                below = rows[nearest == branch]
                if child < 0:
                    leaf[below] = -1 - child
                elif len(below):
                    waiting.append((child, below))
        return leaf

    def can_hold(self, leaf: int, from_points: list[np.ndarray], least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Which annuli (anchors, windows), from ``least`` to ``most``, may meet the leaf.
        ``from_points[n]``: distances of the anchors from the split points of node n."""
        meets = np.ones(least.shape, bool)
        for step in self.paths[leaf]:
            low, high = self.ranges[step]
            for away, lo, hi in zip(from_points[step[0]], low, high):
                away = away[:, None]
                slack = 1e-9 * (1 + away + hi)
                meets &= (lo <= away + most + slack) & (hi + slack >= away - most) & (hi + slack >= least - away)
        return meets


def measured_ranges(rows: DataFrame, tree: Tree, size: int) -> dict:
    """(node, branch) -> least and greatest distance of each of the node's split points."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {}
        for batch in batches:
            for leaf, part in batch.groupby("leaf"):
                x = unpack(part["x"], size)
                for step in tree.paths[leaf]:
                    away = tree.distances(tree.points[step[0]], x)
                    low, high = seen.get(step, (np.inf, 0.0))
                    seen[step] = np.minimum(low, away.min(axis=1)), np.maximum(high, away.max(axis=1))
        found = [(*step, i, lo, hi) for step, both in seen.items() for i, (lo, hi) in enumerate(zip(*both))]
        yield pd.DataFrame(found, columns=["node", "branch", "point", "lo", "hi"])

    ranges: dict = {}
    for node, branch, _, lo, hi in rows.select("leaf", "x").mapInPandas(measure, "node int, branch int, point int, lo double, hi double") \
            .groupBy("node", "branch", "point").agg(F.min("lo"), F.max("hi")).orderBy("node", "branch", "point").collect():
        low, high = ranges.setdefault((node, branch), ([], []))
        low.append(lo)
        high.append(hi)
    return ranges


def best_rows(found: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` first rows per anchor and window: higher scores, then smaller ids."""
    ranked = found.sort_values(["score", "id"], ascending=[False, True])
    return ranked[ranked.groupby(["anchor", "window"]).cumcount() < count]


def search(rows: DataFrame, tree: Tree, anchors: pd.DataFrame, low: np.ndarray, high: np.ndarray,
           same_label: bool, count: int, size: int) -> DataFrame:
    """The ``count`` best rows (anchor, window, id, score) for every anchor and window of
    scores from ``low`` to ``high`` (anchors x windows), both included."""
    a, names, labels, home = (np.stack(anchors["x"]).reshape(-1, size), anchors["id"].values, anchors["label"].values,
                              anchors["leaf"].values)
    squares = (a.astype(float) ** 2).sum(axis=1)[:, None]

    def look(low: np.ndarray, at_home: bool) -> DataFrame:
        shared = rows.sparkSession.sparkContext.broadcast((tree, a, names, labels, home, squares, low, high))

        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            tree, a, names, labels, home, squares, low, high = shared.value
            low = low.copy()
            flat = np.zeros_like(a)     # an anchor's further coordinate is 0
            from_points = [np.sqrt(np.maximum(squares + tree.greatest - 2.0 * a.astype(float) @ p.astype(float).T, 0)).T
                           for p in tree.points]
            kept = pd.DataFrame({"anchor": flat[:0, :1].ravel(), "window": flat[:0, :1].ravel(), "id": flat[:0, :1].ravel(),
                                 "score": flat[:0, :1].ravel()})
            for batch in batches:
                for leaf, part in batch.groupby("leaf"):
                    near, far = (np.sqrt(np.maximum(squares + tree.greatest - 2.0 * s, 0)) for s in (high, low))
                    open_windows = (low <= high) & tree.can_hold(leaf, from_points, near, far)
                    wanted = np.flatnonzero((home == leaf) if at_home else open_windows.any(axis=1))
                    for start in range(0, len(part) if len(wanted) else 0, CHUNK):
                        chunk = part.iloc[start:start + CHUNK]
                        ids = chunk["id"].values
                        scores = exact_product(a[wanted], unpack(chunk["x"], size).T)
                        allowed = (labels[wanted][:, None] == chunk["label"].values) == same_label
                        allowed &= names[wanted][:, None] != ids
                        new = [kept]
                        for window in range(low.shape[1]):
                            q, r = np.nonzero(allowed & (scores >= low[wanted, window, None]) & (scores <= high[wanted, window, None]))
                            new.append(pd.DataFrame({"anchor": wanted[q], "window": window, "id": ids[r], "score": scores[q, r]}))
                        if sum(map(len, new)) > len(kept):
                            kept = best_rows(pd.concat(new), count)
                            full = kept.groupby(["anchor", "window"])["score"].agg(["size", "min"]).query("size == @count")
                            where = tuple(np.array(full.index.tolist(), int).reshape(-1, 2).T)
                            low[where] = np.maximum(low[where], full["min"].values)
            yield kept.assign(anchor=names[kept["anchor"].values.astype(int)])

        wanted = rows.where(F.col("leaf").isin(sorted(set(home.tolist())))) if at_home else rows
        order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
        return wanted.select("id", "label", "x", "leaf").mapInPandas(score, "anchor bigint, window int, id bigint, score bigint") \
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    first = look(low, True).where(F.col("rank") == count).toPandas()
    narrowed, place = low.copy(), pd.Series(range(len(names)), names)
    narrowed[place[first["anchor"]].values, first["window"].values] = first["score"].values
    return look(np.maximum(low, narrowed), False)


def mine_hard_negatives(df: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Scores are inner products of the vectors floor(256 * component); higher ones come first,
    then smaller ids.  The positives of an anchor are its first ``positives`` other rows of
    the same label.  For each, the negatives are the first ``negatives`` rows of other labels
    that score at least ``percent`` percent of the positive's score and not more than it.

    Rows without id or label take no part, nor do null vectors, vectors with null or
    non-finite components and those so long that a score might not fit a long.  Shorter
    vectors count as filled up with zeros.  Rows that repeat an anchor's id are not its
    positives.  An empty table, and one without anchors, give no rows.
    """
    size, spark = longest(df, vector_col), df.sparkSession

    @F.pandas_udf("x binary, squares double")
    def prepared(vector: pd.Series) -> pd.DataFrame:
        usable, x = integer_matrix(vector, size, SCALE)
        squares = (x.astype(float) ** 2).sum(axis=1)
        out = pd.DataFrame({"x": np.full(len(vector), None, object), "squares": np.nan})
        out.loc[usable, "x"] = pd.Series([pack(v) if s < LARGEST else None for v, s in zip(x, squares)], out.index[usable], object)
        out.loc[usable, "squares"] = squares
        return out

    vectors = stored(df.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
                               F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), prepared(vector_col).alias("v"))
                     .select("id", "label", "is_anchor", "v.*").where("id is not null and label is not null and x is not null"), "vectors")
    total, greatest, n_anchors = vectors.agg(F.count("*"), F.max("squares"), F.count_if("is_anchor")).first()
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    if not n_anchors or not size:
        return spark.createDataFrame([], schema)
    sample = unpack(vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("x").toPandas()["x"], size)
    tree = Tree(sample, -(-total // LEAF_ROWS), greatest)

    @F.pandas_udf("int")
    def leaf(x: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf_of(unpack(x, size)))

    # equal vectors share a leaf, however many there are: the id spreads it over tasks
    rows = stored(vectors.withColumn("leaf", leaf("x")).repartitionByRange("leaf", "id").sortWithinPartitions("leaf"), "leaves")
    tree.ranges = measured_ranges(rows, tree, size)

    blocks, results = -(-n_anchors // BLOCK), []
    for block in range(blocks):
        anchors = rows.where("is_anchor").where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block) \
            .dropDuplicates(["id"]).select("id", "label", "x", "leaf").toPandas()
        if anchors.empty:
            continue
        anchors["x"] = list(unpack(anchors["x"], size))
        everything = np.full((len(anchors), 1), ANY)
        found = stored(search(rows, tree, anchors, -everything, everything, True, positives, size), "positives")
        low, high = np.full((len(anchors), positives), 1), np.full((len(anchors), positives), 0)
        place = dict(zip(anchors["id"], range(len(anchors))))
        for anchor, score, rank in found.select("anchor", "score", "rank").toLocalIterator():
            low[place[anchor], rank - 1], high[place[anchor], rank - 1] = -(-percent * score // 100), score
        pairs = search(rows, tree, anchors, low, high, False, negatives, size)
        of = found.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"),
                          F.col("score").alias("positive_score"))
        results.append(stored(pairs.join(of, ["anchor", "window"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "negatives"))
    return reduce(DataFrame.union, results)
