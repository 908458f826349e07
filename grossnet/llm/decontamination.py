"""Benchmark passages in documents, by latent semantic retrieval.

Benchmark items become TF-IDF vectors, weighted by document counts over the whole
corpus.  A randomised singular value decomposition, summed over the partitions of the
items, gives a latent space.  Windows of every document are placed in it; those whose
cosine with an item reaches ``cosine`` are candidates.  A candidate is confirmed when
the longest common subsequence of item and surrounding words covers ``coverage`` of
the item and its rarest words, which carry the answer, are there too.  Small
rewordings therefore still count.

Only items of whose rarest words a text holds at least half can match, so the others are
left out before any vector is built.  Items get one latent space per block of ``BLOCK``;
every worker holds the models of all blocks, so the benchmark must fit its memory.  Null
and empty texts and items match nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.llm.common import read_corpus_table, stored, value_function

WORD = re.compile(r"\w+")
WINDOW, STRIDE, RANK, BLOCK = 24, 8, 64, 2000


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def common_subsequence(item: list[str], words: list[str]) -> int:
    """Length of the longest common subsequence, one machine word per many cells."""
    places: dict[str, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | (1 << i)
    full = (1 << len(item)) - 1
    row = full
    for word in words:
        match = row & places.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return len(item) - row.bit_count()


def document_counts(texts: DataFrame, vocabulary: list[str]) -> tuple[int, dict[str, int]]:
    """Rows, and rows holding each word of ``vocabulary``, over all texts."""
    def count(batches):
        known, counts, rows = set(vocabulary), {}, 0
        for batch in batches:
            for text in batch["text"]:
                rows += 1
                for word in known.intersection(words_of(text)):
                    counts[word] = counts.get(word, 0) + 1
        yield pd.DataFrame([("", rows), *counts.items()], columns=["word", "n"])

    total = texts.mapInPandas(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    found = {r["word"]: r["n"] for r in total.collect()}
    return found.pop("", 0), found


def latent_basis(items: DataFrame, place: dict[str, int], weight: np.ndarray, rank: int = RANK) -> np.ndarray:
    """Right singular vectors (word x rank) of the items' TF-IDF rows; two passes of
    the items' partial products, summed."""
    basis = np.random.default_rng(3).normal(size=(len(place), min(rank, len(place))))
    for _ in range(2):
        def product(batches, basis=basis):
            total = np.zeros_like(basis)
            for batch in batches:
                for text in batch["text"]:
                    at = [place[w] for w in words_of(text)]
                    if at:
                        row = weight[at] / np.linalg.norm(weight[at])
                        np.add.at(total, at, row[:, None] * (row @ basis[at]))
            yield pd.DataFrame({"part": [total.tobytes()]})

        parts = items.coalesce(8).mapInPandas(product, "part binary").collect()
        basis, _ = np.linalg.qr(sum(np.frombuffer(p["part"]).reshape(basis.shape) for p in parts))
    return basis


def matcher(items: list[tuple[int, list[str]]], place, weight, basis, cosine: float, coverage: float):
    """Function from a text to the ids of the items it holds."""
    latent = (basis * weight[:, None]).astype(np.float32)
    latent = np.vstack([latent, np.zeros((1, latent.shape[1]), np.float32)])
    # a long item is sought by parts as long as a window, else no window would resemble it
    parts = [(i, words[at:at + WINDOW]) for i, (_, words) in enumerate(items)
             for at in range(0, max(1, len(words) - WINDOW // 2), WINDOW)]
    item_of = np.array([i for i, _ in parts])
    vectors = np.array([latent[[place[w] for w in words]].sum(axis=0) for _, words in parts])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    answers = [sorted(set(words), key=lambda w: (-weight[place[w]], w))[:4] for _, words in items]
    unknown = len(place)
    asked: dict[str, list[int]] = {}
    for i, rare in enumerate(answers):
        for word in rare:
            asked.setdefault(word, []).append(i)
    asked_words = frozenset(asked)

    def match(text):
        words = words_of(text)
        held = Counter(i for word in asked_words.intersection(words) for i in asked[word])
        possible = np.flatnonzero(np.isin(item_of, [i for i, n in held.items() if 2 * n >= len(answers[i])])) if held else []
        if not len(possible):
            return ([],)
        at = np.fromiter((place.get(w, unknown) for w in words), np.int64, len(words))
        blocks = np.add.reduceat(latent[at], np.arange(0, len(at), STRIDE), axis=0)
        sums = np.vstack([blocks, np.zeros((WINDOW // STRIDE - 1, blocks.shape[1]), np.float32)])
        window = sum(sums[i:i + len(blocks)] for i in range(WINDOW // STRIDE))
        window /= np.maximum(np.linalg.norm(window, axis=1, keepdims=True), 1e-9)
        found = set()
        for row, column in np.argwhere(window @ vectors[possible].T >= cosine):
            item = item_of[possible[column]]
            if item in found:
                continue
            wanted = items[item][1]
            near = words[max(0, row * STRIDE - len(wanted)):row * STRIDE + WINDOW + len(wanted)]
            if 2 * len(set(answers[item]).intersection(near)) >= len(answers[item]) \
                    and common_subsequence(wanted, near) >= coverage * len(wanted):
                found.add(item)
        return (sorted(items[i][0] for i in found),)
    return match


def find_contamination(df: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", cosine: float = 0.5, coverage: float = 0.7) -> DataFrame:
    """Add ``benchmark_items``, the sorted ids of the items a text holds; a column of
    that name is replaced, all others are kept."""
    spark = df.sparkSession
    kept = [c for c in df.columns if c != "benchmark_items"]
    items = stored(benchmark.select(F.col(item_col).cast("bigint").alias("item"), F.col(item_text_col).alias("text"))
                   .where("item is not null and text is not null"), "benchmark")
    blocks = max(1, -(-items.count() // BLOCK))
    items = items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))
    found = []
    for block in range(blocks):
        part = items.where(F.col("block") == block)
        rows = [(r["item"], words) for r in part.orderBy("item", "text").collect() if (words := words_of(r["text"]))]
        if not rows:
            continue
        vocabulary = sorted({w for _, words in rows for w in words})
        total, counts = document_counts(df.select(F.col(text_col).alias("text")), vocabulary)
        place = {w: i for i, w in enumerate(vocabulary)}
        weight = np.log((total + 2) / (np.array([counts.get(w, 0) for w in vocabulary]) + 1))
        model = spark.sparkContext.broadcast((rows, place, weight, latent_basis(part, place, weight)))
        found.append(value_function(lambda model=model: matcher(*model.value, cosine, coverage),
                                    "items array<bigint>")(F.col(text_col))["items"])
    merged = reduce(F.concat, found) if found else F.array().cast("array<bigint>")
    return df.select(*kept, F.array_sort(F.array_distinct(merged)).alias("benchmark_items"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items held by every document; ``contaminated`` where there are any."""
    documents = read_corpus_table(spark, root, "documents").select("doc_id", "text")
    return find_contamination(documents, read_corpus_table(spark, root, "benchmark")) \
        .select("doc_id", "benchmark_items", (F.size("benchmark_items") > 0).alias("contaminated"))
