"""URL filters: address rules, and gradient-boosted trees for what no rule covers.

The trees judge lexical features of the address: lengths, path depth, digit ratio,
character entropy, parameter counts and how often labelled addresses with the same
host suffix are blocked.  They learn from addresses that a rule labels (a bounded
sample, ``sample_rows``, chosen by hash); every address is then judged.

Null addresses and those without ``://`` have an empty host and path and match no
rule.  If the labelled sample holds a single verdict, that verdict is given; without
any labelled address everything unmatched is allowed.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.llm.common import read_corpus_table, stored

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))


def with_host_and_path(df: DataFrame, url_col: str = "url") -> DataFrame:
    rest = F.when(F.instr(url_col, "://") > 0,
                  F.expr(f"substring(`{url_col}`, instr(`{url_col}`, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return df.withColumns({"host": lowered, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def matching_rule(rules=RULES):
    """The longest rule for ``host`` and ``path``, or null."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def char_entropy(text):
    """Shannon entropy of the ASCII characters of an address."""
    size = F.greatest(F.length(text), F.lit(1)).cast("double")
    terms = F.transform(F.array_distinct(F.split(text, "")),
                        lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size)
    return F.aggregate(terms, F.lit(0.0), lambda s, p: s - F.when(p > 0, p * F.log2(p)).otherwise(0.0))


def lexical_features(url_col: str = "url") -> dict:
    url = F.coalesce(F.col(url_col), F.lit(""))
    digits = F.length(F.regexp_replace(url, "[^0-9]", ""))
    return {
        "url_length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "host_depth": F.size(F.split("host", r"\.")).cast("double"),
        "depth": F.size(F.split("path", "/")).cast("double"),
        "digit_ratio": digits / F.greatest(F.length(url), F.lit(1)),
        "entropy": char_entropy(url),
        "parameters": F.size(F.split(url, "[?&]")).cast("double") - 1,
        "hyphens": F.length(F.regexp_replace(url, "[^-]", "")).cast("double"),
    }


def suffixes() -> dict:
    return {"host_suffix": F.substring_index("host", ".", -2), "top_suffix": F.substring_index("host", ".", -1),
            "section": F.regexp_extract("path", "^/([^/]*)", 1)}


def with_suffix_rates(frame: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add the block rate of each suffix among ``labelled`` (a bounded sample), pulled
    towards one half, which unseen suffixes get."""
    for name, value in suffixes().items():
        rates = labelled.groupBy(value.alias("_suffix")).agg(
            ((F.sum("label") + 1) / (F.count("*") + 2)).alias("_rate"))
        frame = frame.withColumn("_suffix", value).join(F.broadcast(rates), "_suffix", "left") \
            .withColumn(f"{name}_rate", F.coalesce("_rate", F.lit(0.5))).drop("_suffix", "_rate")
    return frame


def filter_urls(df: DataFrame, url_col: str = "url", rules=RULES, sample_rows: int = 20_000,
                trees: int = 20) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` (null where a rule decides)
    and ``verdict``; columns of those names are replaced, all others kept."""
    added = ("host", "path", "rule", "block_score", "verdict")
    kept = [c for c in df.columns if c not in added]
    ruled = with_host_and_path(df.select(*kept), url_col).withColumn("rule", matching_rule(rules))
    blocked = F.col("rule").isin([r for r, verdict in rules if verdict == "block"])
    labelled = stored(
        ruled.where(F.col("rule").isNotNull()).select(F.col(url_col).alias("url"), "host", "path", blocked.cast("double").alias("label"))
        .distinct().orderBy(F.xxhash64("url"), "url").limit(sample_rows), "url-sample").coalesce(1)
    verdicts = [r["label"] for r in labelled.select("label").distinct().collect()]
    judge = F.lit(1.0 if verdicts == [1.0] else 0.0)
    if len(verdicts) == 2:
        names = [*lexical_features(), *[f"{name}_rate" for name in suffixes()]]

        def vectors(frame, column):
            rated = with_suffix_rates(frame, labelled)
            rates = {f"{name}_rate": F.col(f"{name}_rate") for name in suffixes()}
            measured = rated.withColumn("_f", F.struct(*[v.cast("double").alias(k) for k, v in
                                                         {**lexical_features(column), **rates}.items()]))
            return VectorAssembler(inputCols=[f"_f_{n}" for n in names], outputCol="_features").transform(
                measured.select(*frame.columns, *[F.col(f"_f.{n}").alias(f"_f_{n}") for n in names]))

        model = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=trees, maxDepth=4, seed=1) \
            .setPredictionCol("_p").setRawPredictionCol("_r").setProbabilityCol("_q").fit(vectors(labelled, "url").select("_features", "label"))
        ruled = model.transform(vectors(ruled, url_col))
        judge = vector_to_array("_q")[1]
    score = F.when(F.col("rule").isNull(), judge)
    verdict = F.when(F.col("rule").isNotNull(), F.when(blocked, "block").otherwise("allow")) \
        .when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return ruled.withColumn("block_score", score).withColumn("verdict", verdict).select(*kept, *added)


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block for the address of every page."""
    return filter_urls(read_corpus_table(spark, root, "pages").select("page_id", "url")) \
        .select("page_id", "host", "path", "rule", "verdict", "block_score")
