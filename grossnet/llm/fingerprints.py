"""Document fingerprints by winnowing.

A text's words, lower-cased runs of letters and digits, are hashed; single characters of
scripts written without spaces count as words.  Every ``GRAM`` consecutive words give one
rolling hash, and every window of ``WINDOW`` hashes keeps its smallest, the rightmost of
equal ones, with its position.  So two texts that share ``WINDOW + GRAM - 1`` consecutive
words always share a fingerprint hash, while a text keeps about two hashes for every
``WINDOW + 1`` words.

A text with fewer words than ``GRAM`` has one hash, of all its words; one without words has
a hash of the whole text; null and empty texts have none.  Everything is column
expressions, in time proportional to the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM, WINDOW = 5, 8
BETWEEN_WORDS = r"[^\p{L}\p{M}\p{N}]+"
# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters
UNSPACED = r"[฀-໿က-႟ក-៿぀-ヿ㐀-鿿]"
POSITION_BITS = 31
LAST_POSITION = (1 << POSITION_BITS) - 1


def bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def folded(values: Column, width: int, pair) -> Column:
    """``pair`` folded over every ``width`` consecutive values, in about log2(width) passes in
    which parts may overlap; over all of them, if they are fewer."""
    def pass_over(values: Column, step: int) -> Column:
        return bound(values, lambda v: F.zip_with(v, F.slice(v, F.lit(step + 1), F.size(v)), pair))

    def whole(v: Column) -> Column:
        out, done = v, 1
        while done < width:
            step = min(done, width - done)
            out, done = pass_over(out, step), done + step
        return F.slice(out, F.lit(1), F.greatest(F.size(v) - width + 1, F.lit(1)))
    return bound(values, whole)


def fingerprint(text: Column) -> Column:
    """array<bigint> of the kept hashes in text order.  The high bits of an entry are the
    hash, the low ones count its position down from ``LAST_POSITION``."""
    text = F.coalesce(text, F.lit(""))
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text)
    words = bound(F.array_remove(F.split(F.lower(spaced), BETWEEN_WORDS), ""),
                  lambda w: F.when((F.size(w) == 0) & (text != ""), F.array(text)).otherwise(w))
    grams = folded(F.transform(words, lambda w: F.xxhash64(w)), GRAM, lambda a, b: F.xxhash64(a, b))
    # the smaller number is the smaller hash, and of equal hashes the one further right
    placed = F.transform(grams, lambda h, at: F.shiftleft(F.shiftright(h, POSITION_BITS), POSITION_BITS) + (F.lit(LAST_POSITION) - at))
    return F.array_distinct(folded(placed, WINDOW, lambda a, b: F.least(a, b)))


def hashes_of(entries: Column) -> Column:
    """The different hashes of a fingerprint, without positions, as integers."""
    return F.array_distinct(F.transform(entries, lambda entry: F.shiftright(entry, POSITION_BITS + 1).cast("int")))


def positions_of(entries: Column) -> Column:
    """For every entry, how many words stand before the first word it covers."""
    return F.transform(entries, lambda entry: (F.lit(LAST_POSITION) - entry.bitwiseAND(F.lit(LAST_POSITION))).cast("int"))


def printed(entries: Column) -> Column:
    """The entries, hash and position in one number each, as text separated by spaces."""
    return F.array_join(entries.cast("array<string>"), " ")


def likeness(a: Column, b: Column) -> Column:
    """Common share of two arrays of different hashes, from 0 to 1; 1 if both are empty."""
    common = F.size(F.array_intersect(a, b))
    return F.coalesce(F.try_divide(common.cast("double"), F.size(a) + F.size(b) - common), F.lit(1.0))


def with_fingerprints(df: DataFrame, text_cols: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column: ``text_cols`` maps new names to texts."""
    return df.withColumns({name: fingerprint(F.col(text)) for name, text in text_cols.items()})
