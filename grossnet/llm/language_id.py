"""Language identification with error-correcting output codes.

Every language has a binary codeword.  One logistic classifier per code bit, over
hashed byte trigrams, predicts that bit; the languages' codewords are then compared
with the predicted bits, each weighted by its logistic loss, and the nearest wins.
The score is the winner's share of the softened distances; predictions whose two
nearest codewords are almost equally far are flagged as ambiguous.

Training uses a bounded sample (``per_language`` distinct texts of each language, those
of lowest hash); prediction reads every whole text.  Null texts and texts
without a letter are ``und`` with score 0; so is everything when nothing is labelled.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grossnet.llm.common import read_corpus_table, value_function

DIMENSIONS = 4096
UNDETERMINED = "und"


def trigram_features(text: str) -> np.ndarray:
    """Square roots of hashed trigram counts, scaled to unit length."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    mixed = data[:-2] * np.uint32(40503) + data[1:-1] * np.uint32(9973) + data[2:] * np.uint32(613)
    counts = np.sqrt(np.bincount((mixed ^ (mixed >> 7)) % DIMENSIONS, minlength=DIMENSIONS))
    return counts / np.linalg.norm(counts)


def codewords(n: int) -> np.ndarray:
    """+1/-1 codeword per class: every distinct two-way split for up to 6 classes,
    else the best separated of several seeded random codes."""
    if n <= 6:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(splits or [(1,)], float).T
    rng, bits = np.random.default_rng(7), 8 * int(np.ceil(np.log2(n)))
    codes = [rng.choice([-1.0, 1.0], (n, bits)) for _ in range(50)]
    return max(codes, key=lambda c: -np.max(c @ c.T - np.eye(n) * 2 * bits))


def fit(features: np.ndarray, classes: np.ndarray, code: np.ndarray,
        steps: int = 400, rate: float = 20.0, penalty: float = 1e-5) -> np.ndarray:
    """Weights (dimension x bit) of the logistic classifiers, by gradient descent
    with momentum; every class weighs the same however many rows it has."""
    target = code[classes]
    weight = (1.0 / np.bincount(classes, minlength=len(code))[classes] / len(code))[:, None]
    weights = np.zeros((features.shape[1], code.shape[1]))
    speed = np.zeros_like(weights)
    for _ in range(steps):
        pull = target / (1 + np.exp(np.clip(target * (features @ weights), -30, 30)))
        speed = 0.9 * speed + features.T @ (weight * pull) - penalty * weights
        weights += rate * 0.1 * speed
    return weights


def decode(margins: np.ndarray, code: np.ndarray) -> tuple[int, float, bool]:
    """Nearest codeword by logistic loss, its score, and whether it is ambiguous."""
    loss = np.logaddexp(0, -code * margins).mean(axis=1)
    near = np.exp(-4 * (loss - loss.min()))
    share = near / near.sum()
    best = int(np.argmax(share))
    runner_up = np.partition(share, -2)[-2] if len(share) > 1 else 0.0
    return best, float(share[best]), bool(share[best] - runner_up < 0.1)


def training_sample(rows: DataFrame, per_language: int) -> tuple[list[str], DataFrame]:
    """(languages, rows of lang and text): up to ``per_language`` distinct texts of each
    language, those of lowest hash, from columns text and lang."""
    hashed = rows.select("lang", "text", F.xxhash64("text").alias("hash"))
    texts = {r["lang"]: r["n"] for r in
             hashed.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()}
    if not texts:
        return [], rows.select("lang", "text")
    # the lowest hashes lie in a part of the hash range that holds about twice as many
    # texts as wanted; only those are compared
    highest = {lang: min(2 ** 63 - 1, 2 ** 64 * 2 * (per_language + 50) // max(n, 1) - 2 ** 63)
               for lang, n in texts.items()}
    near = hashed.where(F.col("hash") <= F.coalesce(*[F.when(F.col("lang") == lang, F.lit(top))
                                                      for lang, top in highest.items()]))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "text"))
    return sorted(texts), near.distinct().withColumn("place", place).where(F.col("place") <= per_language) \
        .select("lang", "text")


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          per_language: int = 400) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(languages, code, weights) from rows with a language and a text with letters."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    languages, chosen = training_sample(rows, per_language)
    if not languages:
        return [], np.zeros((0, 1)), np.zeros((DIMENSIONS, 1))
    features = value_function(
        lambda: lambda text: (trigram_features(text).astype("<f4").tobytes(),), "f binary")(F.col("text"))
    sample = chosen.select("lang", features["f"].alias("f")).collect()
    missing = set(languages) - {r["lang"] for r in sample}
    if missing:
        raise ValueError(f"no training text was found for {sorted(missing)}; did the table change while it was read?")
    code = codewords(len(languages))
    x = np.array([np.frombuffer(r["f"], "<f4") for r in sample], float)
    return languages, code, fit(x, np.array([languages.index(r["lang"]) for r in sample]), code)


def identify_languages(df: DataFrame, model, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous``; columns of those names are
    replaced, all others kept."""
    languages, code, weights = model

    def make():
        def predict(text):
            if not languages or text is None or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0, False
            best, score, ambiguous = decode(trigram_features(text) @ weights, code)
            return languages[best], score, ambiguous
        return predict

    names = ("lang_pred", "score", "ambiguous")
    udf = value_function(make, "lang_pred string, score double, ambiguous boolean")
    kept = [c for c in df.columns if c not in (*names, "_language")]
    return df.withColumn("_language", udf(F.col(text_col))).select(*kept, *[f"_language.{n}" for n in names])


def is_held_out():
    """A quarter of the documents, by checksum of the id, is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    documents = read_corpus_table(spark, root, "documents")
    model = train(documents.where(~is_held_out()))
    return identify_languages(documents.select("doc_id", "text", is_held_out().alias("held_out")), model) \
        .select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
