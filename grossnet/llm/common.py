"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grossnet.session import new_run_dir


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back: later steps
    start from finished files, so a lost executor does not repeat earlier ones."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# rows whose results are handed over at once: those of a whole batch of long texts would
# stand several times in the memory of a worker, and again in that of its executor
ROWS_AT_ONCE = 256


def _in_parts(rows: pd.Series | pd.DataFrame) -> Iterator[pd.Series | pd.DataFrame]:
    for start in range(0, len(rows), ROWS_AT_ONCE):
        yield rows.iloc[start:start + ROWS_AT_ONCE]


def value_function(make: Callable[[], Callable], schema: str):
    """Arrow-batched column function.  ``make`` runs once per task and returns a
    function from one value to a tuple with the fields of ``schema``."""
    names = StructType.fromDDL(schema).names

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        one = make()
        for batch in batches:
            for values in _in_parts(batch):
                yield pd.DataFrame([one(v) for v in values], columns=names)

    apply.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(apply, schema)


def struct_function(make: Callable[[], Callable], schema: str):
    """Like ``value_function``, for a struct column: the function gets one dict per row."""
    names = StructType.fromDDL(schema).names

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        one = make()
        for batch in batches:
            for rows in _in_parts(batch):
                yield pd.DataFrame([one(dict(zip(rows.columns, row))) for row in rows.itertuples(index=False)],
                                   columns=names)

    apply.__annotations__ = {"batches": Iterator[pd.DataFrame], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(apply, schema)


class WordHashes(dict):
    """64-bit hash per word, remembered while the vocabulary stays small."""

    LIMIT = 1_000_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value
