"""Secret scans: known credential forms plus strings of high entropy.

Known forms are found by pattern.  Every other candidate string (20 or more
characters of the key alphabet that no known form covers) is judged by Shannon entropy: a window slides over
it, character counts are updated by one character in and one out, and the string is
reported when any window exceeds the threshold of its character class.  Strings that
look random without being secret (UUIDs, dates and plain numbers, paths, alphabet
runs, placeholders) are on an allow list.

Null and empty texts hold no secrets.  Positions count code points, end exclusive.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.llm.common import read_corpus_table, value_function

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
# entropy in bits per character that a window must exceed, per character class
THRESHOLDS = {"hex": 3.0, "upper": 3.6, "mixed": 3.8}
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"     # UUID
    r"|[0-9+/_=-]+"                                           # numbers, dates, rules
    r"|[A-Za-z+/_=-]+"                                        # words, paths without digits
    r"|(?:[A-Za-z]+|[0-9]{1,4})(?:[/_=+-]+(?:[A-Za-z]+|[0-9]{1,4}))+"  # identifiers, paths
    r"|.*(?:example|placeholder|abcdefgh|12345678|xxxxxx).*", re.IGNORECASE)
LOG2 = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def character_class(value: str) -> str:
    if re.fullmatch(r"[0-9a-fA-F]+", value):
        return "hex"
    return "upper" if value.upper() == value else "mixed"


def highest_entropy(value: str, window: int = WINDOW) -> float:
    """Highest entropy of any window, from counts updated one character at a time."""
    counts: dict[str, int] = {}
    total = best = 0.0
    for i, char in enumerate(value):
        n = counts.get(char, 0)
        total += LOG2[n + 1] - LOG2[n]
        counts[char] = n + 1
        if i >= window - 1:
            best = max(best, math.log2(window) - total / window)
            old = value[i - window + 1]
            total -= LOG2[counts[old]] - LOG2[counts[old] - 1]
            counts[old] -= 1
    return best


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind index, end) of every secret, ordered by start and kind."""
    if not text:
        return []
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    candidates = [(m.start(), m.end()) for m in CANDIDATE.finditer(text)]
    for start, end in candidates:      # a long hexadecimal run always lies in a candidate
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text, start, end)]
    known, reach, at = sorted(found), 0, 0
    for start, end in candidates:
        parts = []      # what no known form covers
        while at < len(known) and known[at][0] < end:
            parts.append((max(start, reach), known[at][0]))
            reach = max(reach, known[at][2])
            at += 1
        for first, last in (*parts, (max(start, reach), end)):
            value = text[first:last]
            if len(value) >= WINDOW and not ALLOWED.fullmatch(value) \
                    and highest_entropy(value) > THRESHOLDS[character_class(value)]:
                found.append((first, 3, last))
    return sorted(found)


def redact(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    """The text with each secret replaced by ``[SECRET]``; overlapping ones by one."""
    if not spans:
        return text
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def scan_secrets(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``secrets``: an array of (kind, start, end), and ``redacted``: the text
    without them.  Columns of those names are replaced, all others kept."""
    def make():
        def scan(text):
            spans = find_secrets(text)
            return [(KINDS[k], s, e) for s, k, e in spans], redact(text, spans)
        return scan

    schema = "secrets array<struct<kind:string,start:int,end:int>>, redacted string"
    kept = [c for c in df.columns if c not in ("secrets", "redacted", "_scan")]
    return df.withColumn("_scan", value_function(make, schema)(F.col(text_col))) \
        .select(*kept, "_scan.secrets", "_scan.redacted")


def joined_spans(spans):
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(parts, ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts per known form, a digest of those spans and
    the list of all spans."""
    found = scan_secrets(read_corpus_table(spark, root, "documents").select("doc_id", "text"))

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *[count(k) for k in KINDS[:3]],
                        F.sha2(joined_spans(known), 256).alias("base_sha256"),
                        joined_spans(F.col("secrets")).alias("spans"), count("entropy"))
