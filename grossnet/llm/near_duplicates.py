"""Near-duplicate documents from SetSketch registers.

A document's set holds its distinct word shingles (fewer words than a shingle: the
whole sequence).  Each of 96 registers keeps the smallest of the set's exponentially
distributed hashes, truncated to an integer on a logarithmic scale, so registers of
a union are the maxima of the parts' registers and equal registers signal overlap.
Bands of five registers give candidates.  The counts of larger, equal and smaller
registers and both set sizes give the most likely similarity of a pair, and only
likely pairs are checked on their full sets.

Documents with equal sets form one class, represented by its smallest id.  Within a
band bucket every class is first compared with the bucket's smallest id.  What then
still lies in different components of a bucket is described by its difference from one
centre.  Two sets of which one is not linked to the centre can only be linked if their
differences overlap, and by how much follows from the sizes, so the rarest shared
differences lead to every missing link.  A large family of loose copies thus loses no
link and never produces all of its pairs.

Null and empty texts have no shingles and are linked with nothing.  Rows without an
id are left out of the links; repeated ids count as one document per row.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grossnet.llm.common import WordHashes, read_corpus_table, stored, value_function
from grossnet.llm.components import connected_components

REGISTERS, ROWS, BANDS = 96, 5, 48
BASE = 1.001
SLACK = 0.2         # five standard deviations of the estimated similarity
SALTS = 16
_SEEDS = np.random.default_rng(11).integers(1, 2**63, REGISTERS, dtype=np.uint64) | np.uint64(1)
_BANDS = [np.random.default_rng(i).permutation(REGISTERS)[:ROWS].tolist() for i in range(BANDS)]


def shingle_hashes(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    width = min(words, len(h))
    out = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        out = (out ^ h[i:len(h) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def registers(values: np.ndarray) -> np.ndarray:
    """SetSketch registers: truncated logarithms of exponential minima."""
    lowest = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(values), 4096):
        mixed = values[at:at + 4096, None] * _SEEDS
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        lowest = np.minimum(lowest, mixed.min(axis=0))
    exponential = -np.log1p(-(lowest.astype(float) + 0.5) / 2.0**64)
    return np.floor(1 - np.log(exponential) / np.log(BASE)).astype(np.int32)


def with_sketches(df: DataFrame, text_col: str, words: int) -> DataFrame:
    def make():
        hashes = WordHashes()

        def sketch(text):
            values = shingle_hashes(text, words, hashes)
            if not len(values):
                return 0, None, None
            return len(values), xxhash.xxh3_128_digest(values.tobytes()), registers(values)
        return sketch

    udf = value_function(make, "n_shingles bigint, digest binary, registers array<int>")
    return df.withColumn("_s", udf(F.col(text_col))).select("id", "_s.*")


def shingle_sets(texts: DataFrame, ids: DataFrame, text_col: str, words: int) -> DataFrame:
    """(id, s) with the shingle set of each text whose id is in ``ids``, a written table:
    its known size lets Spark send a short list to the texts instead of moving these."""
    def make():
        hashes = WordHashes()
        return lambda text: (shingle_hashes(text, words, hashes).view(np.int64),)

    return texts.join(ids, "id").withColumn("_s", value_function(make, "s array<bigint>")(F.col(text_col))) \
        .select("id", "_s.s")


def likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose most likely similarity comes near ``percent``.

    Spark counts an array as one element when it estimates sizes, so the sketches of all
    texts can look small enough to broadcast; the hint keeps them out of the driver.
    """
    sketches = sketches.hint("merge")
    sketched = pairs.join(sketches.select(F.col("id").alias("b"), F.col("registers").alias("rb"), F.col("n").alias("nb")), "b") \
        .join(sketches.select(F.col("id").alias("a"), F.col("registers").alias("ra"), F.col("n").alias("na")), "a")
    def registers_where(test):
        return F.size(F.filter(F.zip_with("ra", "rb", test), lambda holds: holds))

    counted = sketched.select("a", "b", (F.col("na") / (F.col("na") + F.col("nb"))).alias("u"),
                              registers_where(lambda x, y: x > y).alias("more"),
                              registers_where(lambda x, y: x == y).alias("same"),
                              registers_where(lambda x, y: x < y).alias("less"))
    # registers are larger, smaller or equal with the chances u - v*j, v - u*j and j;
    # the likelihood's derivative vanishes at the smaller root of a quadratic in j
    u, v = F.col("u"), 1 - F.col("u")
    p, q = u * u * (F.col("same") + F.col("less")), v * v * (F.col("same") + F.col("more"))
    root = F.sqrt((p - q) * (p - q) + 4 * u * u * v * v * F.col("more") * F.col("less"))
    return counted.where((p + q - root) / (2 * REGISTERS * u * v) >= percent / 100 - SLACK).select("a", "b")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have a similarity of ``percent`` or more."""
    joined = pairs.join(sets.select(F.col("id").alias("b"), F.col("s").alias("t")), "b").join(
        sets.select(F.col("id").alias("a"), "s"), "a")
    common = F.size(F.array_intersect("s", "t"))
    return joined.where(100 * common >= percent * (F.size("s") + F.size("t") - common)).select("a", "b")


def differences(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """How the sets in buckets of several components differ from a centre, the first id of
    the bucket's largest component.  ``placed`` has rows (band, id, component)."""
    largest = placed.groupBy("band", "component").agg(F.count("*").alias("n")).groupBy("band") \
        .agg(F.max_by("component", F.struct("n", "component")).alias("centre"), F.count("*").alias("parts")) \
        .where("parts > 1")
    members = placed.join(largest, "band").where("id <> centre").select("centre", "id", "component").distinct() \
        .withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)))
    # a centre may have very many members: each salt brings its own copy of the centre's set
    centres = largest.select("centre").distinct().join(sets.toDF("centre", "t"), "centre") \
        .withColumn("salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint"))))
    return members.join(sets, "id").join(centres, ["centre", "salt"]) \
        .select("centre", "id", "component", F.size("s").alias("n"), F.size("t").alias("m"),
                F.concat(F.array_except("s", "t"), F.array_except("t", "s")).alias("delta")) \
        .withColumn("d", F.size("delta")) \
        .withColumn("linked", (100 + percent) * F.col("d") <= (100 - percent) * (F.col("n") + F.col("m")))


def open_pairs(deltas: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that can still be linked.

    Sets x and y are linked if they differ in at most (100 - percent) / (100 + percent) of
    their summed sizes, and they differ in d(x) + d(y) - 2 * overlap shingles.  With shingles
    in order of their holders, the rarest one shared leaves room for an overlap of ``r``, the
    number of shingles from there on, in either set.
    """
    many, few = 100 + percent, 100 - percent
    rows = deltas.withColumn("component", F.when(F.col("linked"), F.col("centre")).otherwise(F.col("component"))) \
        .withColumn("v", F.explode("delta")).drop("delta")
    holders = rows.groupBy("centre", "v").agg(F.count("*").alias("holders"), F.min("component").alias("low"),
                                              F.max("component").alias("high")).where("low < high")
    ranked = rows.join(holders.drop("low", "high").hint("merge"), ["centre", "v"]).withColumn(
        "r", F.row_number().over(Window.partitionBy("centre", "id").orderBy(F.desc("holders"), "v")))
    spare = many * (F.col("d") - 2 * F.col("r"))
    # enough room for a partner that is not linked to the centre, and for any partner
    ranked = stored(ranked.withColumn("far", spare < few * (F.col("n") - F.col("m")))
                    .where(F.col("far") | ~F.col("linked") & (spare <= few * (F.col("n") + F.col("m")))), "differences")
    x = ranked.where("not linked").select(
        "centre", "v", F.explode(F.when(F.col("far"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))).alias("near"),
        F.col("id").alias("x"), F.col("component").alias("cx"), F.col("n").alias("nx"), F.col("d").alias("dx"), F.col("r").alias("rx"))
    y = ranked.where("far").select("centre", "v", F.col("linked").alias("near"), "id", "component", "n", "d", "r")
    reaches = many * (F.col("dx") + F.col("d") - 2 * F.least("rx", "r")) <= few * (F.col("nx") + F.col("n"))
    # ids and sizes repeat in the written rows, so their files are far smaller than the rows
    return x.join(y.hint("merge"), ["centre", "v", "near"]).where((F.col("cx") != F.col("component")) & reaches
                                                    & (F.col("near") | (F.col("x") < F.col("id")))) \
        .select(F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b")).distinct()


def near_duplicate_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = 5, percent: int = 80) -> DataFrame:
    """One row (id, n_shingles, component_id, kept) per row of ``df``."""
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = stored(with_sketches(texts, "text", words), "sketches")
    usable = sketches.where("n_shingles > 0 and id is not null")
    classes = stored(usable.groupBy("digest").agg(F.min("id").alias("rep"), F.first("registers").alias("registers"),
                                                  F.first("n_shingles").alias("n")), "classes")
    reps = classes.select(F.col("rep").alias("id"), "registers", "n").dropDuplicates(["id"])
    bands = F.array(*[F.xxhash64(F.lit(i), *[F.col("registers")[r] for r in band]) for i, band in enumerate(_BANDS)])
    buckets = reps.select("id", F.explode(bands).alias("band"))
    shared = buckets.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("size")).where("size > 1")
    # every text has a row per band, which the estimated size leaves out: not to be broadcast
    members = stored(buckets.join(shared.hint("merge"), "band"), "buckets")

    stars = members.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    stars = stored(likely(stars, reps, percent), "pairs")
    # a bucket of two is settled by its one pair
    wanted = stars.select(F.explode(F.array("a", "b")).alias("id")).union(members.where("size > 2").select("id"))
    sets = stored(shingle_sets(texts, stored(wanted.distinct(), "wanted"), "text", words), "shingles")
    links = stored(verified(stars, sets, percent), "links")
    parts = connected_components(links)

    placed = members.where("size > 2").join(parts, "id", "left") \
        .select("band", "id", F.coalesce("component", "id").alias("component"))
    deltas = stored(differences(placed, sets, percent), "deltas")
    rest = stored(likely(open_pairs(deltas, percent), reps, percent), "pairs")
    near = deltas.where("linked and component <> centre").select("centre", "id")
    parts = connected_components(links.union(near).union(verified(rest, sets, percent)))

    # the class's smallest id stands for it; an id with several rows joins their classes
    named = classes.join(parts, classes["rep"] == parts["id"], "left") \
        .select("digest", F.coalesce("component", "rep").alias("component_id"))
    # an exact match of digests may involve thousands of copies: adaptive execution splits them.
    # There is a class per different text, too many for the driver
    grouped = sketches.join(named.hint("merge"), "digest", "left") \
        .withColumn("component_id", F.coalesce("component_id", "id"))
    return grouped.select("id", "n_shingles", "component_id",
                          F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group, set size and survivor flag of every document, on 4-word shingles."""
    return near_duplicate_groups(read_corpus_table(spark, root, "documents"), words=4) \
        .withColumnRenamed("id", "doc_id")
