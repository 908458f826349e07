"""Removal of long word passages that already occur in an earlier document.

A word is removed when a window of ``width`` consecutive words covers it whose exact
sequence also starts in a document with a smaller id.

Texts are rewritten by rounds of recompression: runs of two equal words, then in each
round the pairs whose left and right symbol fall into opposite halves of the alphabet,
become one new symbol.  Names are hashes of what they replace, so all tasks name
equal runs and pairs alike without exchanging a dictionary, and equal passages get the
same symbols except for a few words at their ends.  Each window is represented by the
lowest symbol well inside it; neighbouring windows share theirs.  Symbols, with the
words around them that all their windows contain, are matched across documents; only
windows around shared ones are compared in full, as two 64-bit hashes.

Null and empty texts have no words.  Repeated ids do not remove each other's text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.llm.common import WordHashes, read_corpus_table, stored, struct_function, value_function

WIDTH = 50
EDGE = 8            # words at either end of a passage whose symbols may differ
ROUNDS = 2
MIX = np.uint64(0x9E3779B97F4A7C15)
ROOTS = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def symbols(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, name) of the symbols after all rounds; none is longer than 8 words."""
    start, name = np.arange(len(h)), h
    for level in range(ROUNDS + 1):
        if len(name) < 2:
            break
        if level == 0:      # runs of exactly two equal words
            same = name[1:] == name[:-1]
            joins = same & ~np.r_[False, same[:-1]] & ~np.r_[same[1:], False]
        else:
            left = (mixed(name + np.uint64(level)) >> np.uint64(63)).astype(bool)
            joins = left[:-1] & ~left[1:]
        merged = name.copy()
        merged[:-1][joins] = mixed(mixed(name[:-1][joins]) + name[1:][joins])
        keep = np.r_[True, ~joins]
        start, name = start[keep], merged[keep]
    return start, name


def anchors(h: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position, first window, last window) of each symbol that represents windows."""
    bits = np.uint64(max(len(h).bit_length(), 1))
    start, name = symbols(h)
    order = np.full(len(h), np.iinfo(np.uint64).max, np.uint64)
    order[start] = (mixed(name) >> bits << bits) | start.astype(np.uint64)
    span, size = width - 3 * EDGE + 1, 1
    low = order[EDGE:len(h) - 2 * EDGE + 1]
    while size * 2 <= span:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if span > size:
        low = np.minimum(low[:size - span], low[span - size:])
    at = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return at[first], first, np.r_[first[1:] - 1, len(at) - 1]


def range_hashes(h: np.ndarray, begin: np.ndarray, end: np.ndarray, root: int) -> np.ndarray:
    """Hash of the words from ``begin`` to ``end`` (exclusive), wherever they stand."""
    inverse = np.uint64(pow(root, -1, 2**64))
    up = np.cumprod(np.full(len(h), np.uint64(root)))
    down = np.cumprod(np.full(len(h), inverse))
    total = np.r_[np.uint64(0), np.cumsum(mixed(h ^ np.uint64(root)) * up)]
    return mixed((total[end] - total[begin]) * down[begin]).view(np.int64)


def word_hashes(text: str | None, hashes: WordHashes) -> np.ndarray:
    found = (text or "").encode().split()
    return np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))


def drop_windows(text: str | None, first, last, width: int) -> tuple[int, int, str]:
    """(words, words removed, remaining text), given runs of repeated windows."""
    found = (text or "").encode().split()
    if first is None or not len(first):
        return len(found), 0, b" ".join(found).decode()
    change = np.zeros(len(found) + 1, np.int64)
    np.add.at(change, np.asarray(first, np.int64), 1)
    np.add.at(change, np.asarray(last, np.int64) + width, -1)
    gone = np.cumsum(change[:-1]) > 0
    return len(found), int(gone.sum()), b" ".join([w for w, g in zip(found, gone) if not g]).decode()


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """One row (id, n_words, n_removed, kept_text) per row of ``df``; ``width`` is at
    least 40 words."""
    if width < 5 * EDGE:
        raise ValueError(f"width must be {5 * EDGE} or more")
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                      F.xxhash64(text_col).alias("version"))

    def find():
        hashes = WordHashes()

        def one(text):
            h = word_hashes(text, hashes)
            if len(h) < width:
                return None, None, None, None
            at, first, last = anchors(h, width)
            # every window that a symbol can represent holds these words around it
            core = range_hashes(h, at - EDGE, at + 2 * EDGE, ROOTS[0])
            around = range_hashes(h, first, last + width, ROOTS[1]) ^ (at - first)
            return core, around, first, last
        return one

    udf = value_function(find, "core array<bigint>, around array<bigint>, first array<int>, last array<int>")
    found = stored(texts.where("id is not null").withColumn("_a", udf(F.col("text")))
                   .select("id", "version", F.explode(F.arrays_zip("_a.core", "_a.around", "_a.first", "_a.last"))
                           .alias("z")).select("id", "version", "z.*"), "anchors")
    # equal surroundings repeat as a whole: only their first document needs a closer look
    contexts = found.groupBy("core", "around").agg(F.min("id").alias("earliest"), F.count("*").alias("n"))
    varied = contexts.groupBy("core").agg(F.count("*").alias("contexts"))
    shared = stored(contexts.join(varied, "core").where("n > 1 or contexts > 1"), "shared")
    hits = stored(found.join(shared, ["core", "around"])
                  .select("id", "version", "first", "last", "contexts", (F.col("id") > F.col("earliest")).alias("whole"))
                  .where("whole or contexts > 1"), "hits")

    def expand():
        hashes = WordHashes()

        def one(value):
            h = word_hashes(value["text"], hashes)
            starts = np.unique(np.concatenate([np.arange(a, b + 1) for a, b in zip(value["first"], value["last"])]))
            return starts, *[range_hashes(h, starts, starts + width, root) for root in ROOTS]
        return one

    def runs(rows):
        return rows.groupBy("id", "version").agg(F.collect_list(F.struct("first", "last")).alias("r")) \
            .select("id", "version", F.col("r.first").alias("first"), F.col("r.last").alias("last"))

    closer = texts.dropDuplicates(["id", "version"]).join(runs(hits.where("not whole")), ["id", "version"])
    windows = stored(closer.select("id", "version", struct_function(expand, "s array<int>, x array<bigint>, y array<bigint>")(
        F.struct("text", "first", "last")).alias("_w"))
        .select("id", "version", F.explode(F.arrays_zip("_w.s", "_w.x", "_w.y")).alias("z")).select("id", "version", "z.*"),
        "windows")
    earliest = windows.groupBy("x", "y").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b")
    repeated = windows.join(earliest, ["x", "y"]).where("id > a") \
        .select("id", "version", F.col("s").alias("first"), F.col("s").alias("last"))
    removed = runs(hits.where("whole").select("id", "version", "first", "last").union(repeated))

    def cut():
        return lambda value: drop_windows(value["text"], value["first"], value["last"], width)

    return texts.join(removed, ["id", "version"], "left").select(
        "id", struct_function(cut, "n_words bigint, n_removed bigint, kept_text string")(
            F.struct("text", "first", "last")).alias("_k")).select("id", "_k.*")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words, removed words and a digest of the remaining text of every document."""
    return remove_repeats(read_corpus_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
