"""Main text of web pages by wrappers inferred per host.

A page is read as a stream of text slots, each with the containers around it.  Slots
of the same container repeat and become one repeated group.  The pages of a host are
aligned one after another into a wrapper, an expression without alternatives: groups
missing from some pages become optional, and text that differs between pages becomes
a slot while equal text stays fixed.  Wrappers of parts of a host merge the same way,
so partial ones are built where the pages lie and only they are shuffled.

A page's main text is what its wrapper has inside the article (or main) container,
without navigation, notices, adverts, comments and the like, and without containers
whose text stays the same in different articles.  Pages without such a container give all their other text.

Null and empty pages have an empty text.  Pages without a host share one wrapper.
"""

from __future__ import annotations

import html
import json
import re
from difflib import SequenceMatcher

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.llm.common import read_corpus_table, stored, struct_function

TOKENS = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|textarea|select|button|title)(?=[\s/>])"
                    r"[^>]*>.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<",
                    re.DOTALL | re.IGNORECASE)
CONTAINERS = frozenset("body nav header footer aside main article section div form ul ol table figure dialog menu".split())
INLINE = frozenset("a abbr b bdi bdo cite code del dfn em font i ins kbd mark q s samp small span strong sub sup "
                   "time tt u var wbr img".split())
SIDE_TAGS = frozenset("nav header footer aside form dialog menu".split())
SIDE_WORDS = frozenset("ad ads advert advertisement banner sponsor sponsored promo menu nav navbar navigation breadcrumb "
                       "breadcrumbs sidebar header footer cookie cookies consent notice newsletter subscribe popup modal "
                       "comment comments respond reply replies disqus share sharing social related widget login "
                       "search".split())
# words that say nothing about what a container holds
PLAIN_WORDS = frozenset("area bar block box button buttons container content icons inner items links list module outer "
                        "panel post posts articles section stories thread wrap wrapper".split())
SIDE = "~side"      # marks a container named like a side part and nothing else
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
HOLDERS = frozenset(("body", "main", "article"))
ENOUGH_ARTICLES = 5


def text_blocks(page: str | None) -> list[tuple[str, str]]:
    """(container path, text) of every block with text, in page order."""
    blocks: list[tuple[str, str]] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []

    def close_block():
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((">".join(label for _, label in stack), text))
        parts.clear()

    for token in TOKENS.finditer(page or ""):
        tag = (token[3] or "").lower()
        if not tag:
            if token[0][0] != "<" or token[0] == "<":
                parts.append(token[0])
        elif tag not in INLINE:
            close_block()
            if tag in CONTAINERS:
                if token[2]:
                    at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
                    if at is not None:
                        del stack[at:]
                elif not token[4].endswith("/"):
                    names = " ".join(m.strip("\"'") for m in NAMED.findall(token[4])).lower()
                    words = sorted(set(re.findall(r"[a-z]+", names)))
                    parts_of = [set(re.findall(r"[a-z]+", name)) for name in names.split()]
                    side = any(w & SIDE_WORDS and w <= SIDE_WORDS | PLAIN_WORDS for w in parts_of)
                    stack.append((tag, ".".join([tag, *words, *[SIDE] * side])))
    close_block()
    return blocks


def is_side(path: str, holding: frozenset[str] = frozenset()) -> bool:
    """Whether a container of the path is beside the main text.  Class names of the body,
    of main and of the outermost article say nothing about that, nor do containers in
    ``holding``, given by their paths.  Inside the article a name must mean nothing but a
    side part: "related-posts" does, "related-work" does not."""
    labels = path.split(">")
    in_article = False
    for i, label in enumerate(labels):
        tag, *words = label.split(".")
        named = (SIDE in words if in_article else SIDE_WORDS.intersection(words)) and (tag not in HOLDERS or tag == "article" and in_article)
        if (named or tag in SIDE_TAGS) and ">".join(labels[:i + 1]) not in holding:
            return True
        in_article |= tag == "article"
    return False


def main_depth(path: str) -> int:
    """Labels up to the article or main container, 0 without one."""
    labels = path.split(">")
    for wanted in ("article", "main"):
        for i, label in enumerate(labels):
            if wanted in label.split("."):
                return i + 1
    return 0


def around_article(path: str) -> frozenset[str]:
    """Paths of the containers around the outermost article or main element, if any."""
    labels = path.split(">")
    tags = [label.split(".")[0] for label in labels]
    depth = next((tags.index(tag) for tag in ("article", "main") if tag in tags), 0)
    return frozenset(">".join(labels[:i + 1]) for i in range(depth))


def without_sides(blocks: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The blocks that are not beside the main text.  If an article inside a container
    named or tagged like a side part is longer than all other text, that container
    holds the page's article and is none."""
    clear = [(path, text) for path, text in blocks if not is_side(path)]
    if any(label.split(".")[0] == "article" for path, _ in clear for label in path.split(">")):
        return clear
    lengths: dict[frozenset[str], int] = {}
    for path, text in blocks:
        holding = around_article(path)
        if holding and is_side(path) and not is_side(path, holding):
            lengths[holding] = lengths.get(holding, 0) + len(text)
    if not lengths or max(lengths.values()) <= sum(len(text) for _, text in clear):
        return clear
    holding = max(lengths, key=lengths.get)
    return [(path, text) for path, text in blocks if not is_side(path, holding)]


def page_wrapper(blocks: list[tuple[str, str]]) -> list[list]:
    """[path, articles, repeated, fixed text or null] per group of slots.  For containers
    inside the article, ``articles`` lists the digest of the article's own text."""
    inside = [(path, text) for path, text in without_sides(blocks) if main_depth(path)]
    own = [text for path, text in inside if path.count(">") + 1 == main_depth(path)]
    article = [xxhash.xxh3_64_hexdigest(" ".join(own).encode("utf-8", "replace"))]
    nested = {path for path, _ in inside if path.count(">") + 1 > main_depth(path)}
    groups: dict[str, list] = {}
    for path, text in blocks:
        group = groups.setdefault(path, [path, 0, xxhash.xxh3_64()])
        group[1] += 1
        group[2].update(text.encode("utf-8", "replace"))
    return [[path, article if path in nested else [], int(n > 1), text.hexdigest()] for path, n, text in groups.values()]


def united(a: list, b: list) -> list:
    """One group for both; of the articles around it, as many as matter are kept."""
    return [a[0], sorted({*a[1], *b[1]})[:ENOUGH_ARTICLES], a[2] | b[2], a[3] if a[3] == b[3] else None]


def align(left: list[list], right: list[list]) -> list[list]:
    """One wrapper for both: matching groups unite, the others become optional."""
    if [g[0] for g in left] == [g[0] for g in right]:
        return [united(a, b) for a, b in zip(left, right)]
    out, placed = [], {}
    match = SequenceMatcher(None, [g[0] for g in left], [g[0] for g in right], autojunk=False)
    for _, a, b, c, d in match.get_opcodes():
        for group in left[a:b] + right[c:d]:
            if group[0] in placed:
                placed[group[0]][:] = united(placed[group[0]], group)
            else:
                placed[group[0]] = group[:]
                out.append(placed[group[0]])
    return out


def fixed_paths(wrapper: list[list]) -> set[str]:
    """Containers inside the article whose text never changes although they stand in
    different articles.  Copies of one article count once."""
    return {path for path, articles, _, text in wrapper if text is not None and len(articles) >= ENOUGH_ARTICLES}


def main_text(page: str | None, fixed: set[str]) -> str:
    blocks = without_sides(text_blocks(page))
    inside = [(path, text) for path, text in blocks if main_depth(path)]
    return " ".join(text for path, text in inside or blocks if path not in fixed)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper as JSON) from columns host and html."""
    def partial(batches):
        wrappers: dict[str, list] = {}
        for rows in batches:
            for host, page in zip(rows["host"], rows["html"]):
                found = page_wrapper(text_blocks(page))
                wrappers[host] = align(wrappers[host], found) if host in wrappers else found
                if len(wrappers) >= 10_000:     # memory stays bounded with very many hosts
                    yield pd.DataFrame([(h, json.dumps(w)) for h, w in wrappers.items()], columns=["host", "wrapper"])
                    wrappers.clear()
        yield pd.DataFrame([(h, json.dumps(w)) for h, w in wrappers.items()], columns=["host", "wrapper"])

    def merge(rows):
        whole = json.loads(rows["wrapper"].iloc[0])
        for other in rows["wrapper"].iloc[1:]:
            whole = align(whole, json.loads(other))
        return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [json.dumps(whole)]})

    schema = "host string, wrapper string"
    parts = pages.select("host", "html").mapInPandas(partial, schema)
    some = parts.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(32))).groupBy("host", "part") \
        .applyInPandas(merge, schema)
    return some.groupBy("host").applyInPandas(merge, schema)


def extract_text(df: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Add ``main_text``; a column of that name is replaced, all others are kept."""
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"://([^/?#]*)", 1)), F.lit(""))
    wrappers = stored(host_wrappers(df.select(host.alias("host"), F.col(html_col).alias("html"))), "wrappers")

    def fixed():
        return lambda value: (sorted(fixed_paths(json.loads(value["wrapper"]))),)

    rules = stored(wrappers.select(F.col("host").alias("_host"), struct_function(fixed, "fixed array<string>")(
        F.struct("wrapper")).alias("_f")).select("_host", F.col("_f.fixed").alias("_fixed"))
        .where(F.size("_fixed") > 0), "wrapper-rules")

    def extract():
        return lambda value: (main_text(value["html"], set(() if value["fixed"] is None else value["fixed"])),)

    kept = [c for c in df.columns if c != "main_text"]
    return df.select(*kept).withColumn("_host", host).join(rules, "_host", "left").withColumn(
        "_t", struct_function(extract, "main_text string")(F.struct(F.col(html_col).alias("html"), F.col("_fixed").alias("fixed")))) \
        .select(*kept, "_t.main_text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_corpus_table(spark, root, "pages")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars"))
