"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by three rounds of random signs and a fast Hadamard transform;
its hash is the axis, with sign, that lies closest.  A bucket joins the hashes of
several rotations: more of them for more vectors, so a bucket holds few unrelated ones at
any size of the table, and more tables for more rotations, to keep recall.  Each vector is
stored in its own bucket of every table and also looks into the buckets that take the
second closest axis of one rotation.

Pairs that meet are first compared by the signs of 64 rotated coordinates.  At a cosine of
0.95 six or seven of them differ on average, and more than ``SIGNS_APART`` less than once
in 100,000 pairs.  The others are kept when their cosine, in double precision, reaches the
threshold.

Equal vectors form one class and are compared once.  Null and zero vectors and those
with null or non-finite components link with nothing.  Vectors of different lengths
are never linked.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.llm.common import read_corpus_table, stored
from grossnet.llm.components import connected_components

SIGNS, SIGNS_APART = 64, 20
CHUNK = 256


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of the last axis, scaled to keep lengths."""
    n, step = x.shape[-1], 1
    while step < n:
        y = x.reshape(*x.shape[:-1], n // (2 * step), 2, step)
        x = np.stack([y[..., 0, :] + y[..., 1, :], y[..., 0, :] - y[..., 1, :]], -2).reshape(x.shape)
        step *= 2
    return x / np.sqrt(n)


def hash_shape(size: int, vectors: int) -> tuple[int, int]:
    """(tables, rotations per table): at least eight buckets per vector."""
    rotations = max(2, math.ceil(math.log(8 * max(vectors, 1)) / math.log(2 * size)))
    return 8 * rotations, rotations


def rotation_signs(size: int, tables: int, rotations: int) -> np.ndarray:
    return np.random.default_rng(5).choice(np.array([-1, 1], np.float32), (3, tables, rotations, size))


def buckets(unit: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(own bucket per table, further buckets to look into, sign bits) of each unit vector."""
    _, tables, rotations, size = signs.shape
    x = np.zeros((len(unit), 1, 1, size), np.float32)
    x[:, 0, 0, :unit.shape[1]] = unit
    for s in signs:
        x = hadamard(x * s)
    bits = np.packbits(x.reshape(len(x), -1)[:, :SIGNS] > 0, axis=1).view(np.int64)[:, 0] if size >= SIGNS else np.zeros(len(x), np.int64)
    away = np.abs(x)
    first = away.argmax(axis=3)[..., None]
    np.put_along_axis(away, first, -1, 3)
    second = away.argmax(axis=3)[..., None]
    first, second = (2 * a[..., 0] + (np.take_along_axis(x, a, 3)[..., 0] > 0) for a in (first, second))
    places = (2 * size) ** np.arange(rotations, dtype=np.int64)
    own = (first * places).sum(axis=2) + np.arange(tables) * (2 * size) ** rotations
    near = own[..., None] + (second - first) * places
    return own, near.reshape(len(x), -1), bits


def embedding_groups(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     threshold: float = 0.95) -> DataFrame:
    """One row (id, n_links, component_id, kept) per row of ``df``."""
    count = df.count()

    @F.pandas_udf("digest binary, unit array<double>, own array<bigint>, near array<bigint>, signs bigint")
    def hashed(vectors: pd.Series) -> pd.DataFrame:
        out = [(None,) * 5] * len(vectors)
        lengths = vectors.map(lambda v: 0 if v is None else len(v))
        for length in sorted(set(lengths) - {0}):
            size = max(2, 1 << (length - 1).bit_length())
            signs = rotation_signs(size, *hash_shape(size, count))
            rows = np.flatnonzero(lengths == length)
            for at in range(0, len(rows), CHUNK):
                part = rows[at:at + CHUNK]
                v = np.stack(vectors.iloc[part].values).astype(float)
                norm = np.linalg.norm(v, axis=1)
                usable = np.isfinite(norm) & (norm > 0)
                v, part = v[usable], part[usable]
                unit = v / norm[usable, None]
                for i, *values in zip(part, v, unit, *buckets(unit, signs)):
                    out[i] = xxhash.xxh3_128_digest(values[0].tobytes()), *values[1:]
        return pd.DataFrame(out, columns=["digest", "unit", "own", "near", "signs"])

    rows = stored(df.select(F.col(id_col).alias("id"), hashed(vector_col).alias("_h")).select("id", "_h.*"), "vectors")
    usable = rows.where("digest is not null and id is not null")
    classes = stored(usable.groupBy("digest").agg(
        F.min("id").alias("rep"), F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("unit", "own", "near", "signs")]), "classes")
    own = classes.select(F.col("rep").alias("a"), F.col("signs").alias("sa"), F.explode("own").alias("bucket"))
    look = classes.select(F.col("rep").alias("b"), F.col("signs").alias("sb"), F.explode(F.concat("own", "near")).alias("bucket"))
    alike = F.bit_count(F.col("sa").bitwiseXOR(F.col("sb"))) <= SIGNS_APART
    pairs = own.join(look, "bucket").where((F.col("a") != F.col("b")) & alike) \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    unit = classes.select("rep", "unit", "copies")
    both = pairs.join(unit.toDF("b", "ub", "cb"), "b").join(unit.toDF("a", "ua", "ca"), "a")
    cosine = F.aggregate(F.zip_with("ua", "ub", lambda x, y: x * y), F.lit(0.0), lambda s, p: s + p)
    links = stored(both.where((F.size("ua") == F.size("ub")) & (cosine >= threshold)).select("a", "b", "ca", "cb"), "links")
    others = links.select(F.col("a").alias("rep"), F.col("cb").alias("n")).union(links.select("b", "ca")) \
        .groupBy("rep").agg(F.sum("n").alias("others"))
    parts = connected_components(links.select("a", "b")).withColumnRenamed("id", "rep")
    named = classes.select("digest", "rep", "copies").join(others, "rep", "left").join(parts, "rep", "left") \
        .select("digest", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                F.coalesce("component", "rep").alias("component_id"))
    return rows.select("id", "digest").join(named, "digest", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links, group and survivor flag of every embedding."""
    return embedding_groups(read_corpus_table(spark, root, "embeddings")).withColumnRenamed("id", "vec_id")
