"""License notices in documents, by MinHash bands over overlapping text windows.

Words are lower-cased runs of letters and digits; shingles are word pairs.  Long
notices are cut into overlapping segments of five shingles.  Every text is read in
windows of eight shingles that start every four, so any segment lies whole in some
window and shares at least half of its shingles; with 12 bands of one minimum each, a
window misses a segment it holds with a chance below 0.03 %.  A retrieved notice is
verified exactly: the share of its shingles found around the window must reach
``containment``.  Licenses of nearly equal wording are told apart by phrases that must
or must not stand near.  SPDX lines are read as they are.

Everything is DataFrame expressions.  The notices are a parameter of bounded size
(``MAX_NOTICES``).  Null and empty texts hold no notice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.llm.common import read_corpus_table

COPYLEFT = "redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation"
GPL, LGPL, OLD_LGPL, AGPL = (f"GNU {kind}General Public License" for kind in ("", "Lesser ", "Library ", "Affero "))
BSD_BINARY = ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
              "following disclaimer in the documentation and/or other materials provided with the distribution")
BSD_NAMES = ("may be used to endorse or promote products derived from this software without specific prior "
             "written permission")
BSD_ADVERTS = ("All advertising materials mentioning features or use of this software must display the following "
               "acknowledgement")
FREE_USE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
FREE_USE_IF = FREE_USE + ", provided that the above copyright notice and this permission notice appear in all copies"

# (license identifier, wording, phrases that must stand there unchanged, wordings that must not
# follow or precede closely): file headers, and passages that only the full text has
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", COPYLEFT.format(GPL), (GPL, "version 3 of")),
    ("GPL-3.0", f"{GPL} Version 3, 29 June 2007"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", COPYLEFT.format(GPL), (GPL, "version 2 of")),
    ("GPL-2.0", COPYLEFT.format(f"{GPL} version 2"), (f"{GPL} version 2 as",)),
    ("GPL-2.0", f"{GPL} Version 2, June 1991"),
    ("LGPL-3.0", COPYLEFT.format(LGPL), (LGPL, "version 3 of")),
    ("LGPL-3.0", f"{LGPL} Version 3, 29 June 2007"),
    ("LGPL-2.1", COPYLEFT.format(LGPL), (LGPL, "version 2.1 of")),
    ("LGPL-2.1", f"{LGPL} Version 2.1, February 1999"),
    ("LGPL-2.0", COPYLEFT.format(OLD_LGPL), (OLD_LGPL, "version 2 of")),
    ("LGPL-2.0", f"{OLD_LGPL} Version 2, June 1991"),
    ("AGPL-3.0", COPYLEFT.format(AGPL), (AGPL, "version 3 of")),
    ("AGPL-3.0", f"{AGPL} Version 3, 19 November 2007"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0 International"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"),
    ("CC-BY-NC-ND-4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "dedicated all copyright and related and neighboring rights to this software to the public domain"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted", (),
     (BSD_BINARY,)),
    ("BSD-2-Clause", BSD_BINARY, (), (BSD_NAMES, BSD_ADVERTS)),
    ("BSD-3-Clause", BSD_NAMES, (), (BSD_ADVERTS,)),
    ("BSD-4-Clause", BSD_ADVERTS),
    ("ISC", FREE_USE_IF),
    ("0BSD", FREE_USE, (), (FREE_USE_IF,)),
    ("Zlib", "In no event will the authors be held liable for any damages arising from the use of this software"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("EPL-2.0", "under the terms of the Eclipse Public License 2.0", ("Eclipse Public License 2.0",)),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)
MAX_NOTICES = 1000
BANDS, WINDOW, STEP, SEGMENT = 12, 8, 4, 5
CLOSE = 80      # word pairs, fewer than the disclaimer between two BSD notices has
SPDX_NAME = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
SPDX_LINE = rf"SPDX-License-Identifier:[ \t]*({SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_NAME})*)"


def spdx_licenses(text):
    """Identifiers in the SPDX lines of a text, without exceptions and version suffixes."""
    lines = F.regexp_extract_all(text, F.lit(SPDX_LINE), F.lit(1))
    names = F.flatten(F.transform(lines, lambda line: F.split(
        F.regexp_replace(line, r"[ \t]+WITH[ \t]+[^ \t]+|[()]", ""), r"[ \t]+(AND|OR)[ \t]+")))
    plain = F.transform(names, lambda name: F.regexp_replace(name, r"(-only|-or-later|\+|\.)$", ""))
    return F.filter(plain, lambda name: ~name.isin("NONE", "NOASSERTION"))


def with_shingles(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``h``: hashes of the word pairs of a text, in order."""
    split = df.withColumn("w", F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[^\p{L}\p{N}]+")) \
        .withColumn("w", F.filter("w", lambda word: word != ""))
    pairs = F.greatest(F.size("w") - 1, F.lit(0))
    return split.withColumn("h", F.zip_with(F.slice("w", F.lit(1), pairs), F.slice("w", F.lit(2), pairs),
                                            lambda a, b: F.xxhash64(a, b))).drop("w")


def band(hashes, number):
    return F.xxhash64(number, F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, number))))


def scan_licenses(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices=NOTICES,
                  containment: float = 0.9) -> DataFrame:
    """One row (id, licenses, n_licenses) per row of ``df``; ``licenses`` lists the
    identifiers found, in alphabetical order."""
    if len(notices) > MAX_NOTICES:
        raise ValueError(f"scan at most {MAX_NOTICES} notices at a time")
    notices = [(*notice, (), ())[:4] for notice in notices]
    numbers = F.array(*[F.lit(i) for i in range(BANDS)])
    wordings = sorted({wording for _, wording, _, _ in notices})
    phrases = sorted({*wordings, *[p for _, _, kept, absent in notices for p in (*kept, *absent)]})
    cut = F.transform(F.sequence(F.lit(1), F.greatest(F.size("h") - SEGMENT + 1, F.lit(1))),
                      lambda i: F.slice("h", i, SEGMENT))
    known = with_shingles(df.sparkSession.createDataFrame([(p, p) for p in phrases], "phrase string, words string"), "words") \
        .withColumn("bands", F.flatten(F.transform(cut, lambda part: F.transform(numbers, lambda n: band(part, n))))) \
        .collect()
    shingles = {row["phrase"]: row["h"] for row in known}
    listed = sorted({b for row in known if row["phrase"] in wordings for b in row["bands"]})
    pairs = sorted({h for wording in wordings for h in shingles[wording]})
    least = min([SEGMENT, *[len(set(shingles[wording])) for wording in wordings]])

    texts = with_shingles(df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text")
    starts = F.sequence(F.lit(1), F.greatest(F.size("h"), F.lit(1)), F.lit(STEP))
    # a window that holds a whole segment has that many known shingles; others need no look
    hits = F.filter(starts, lambda at: (F.size(F.filter(F.slice("h", at, WINDOW), lambda h: h.isin(pairs))) >= least)
                    & F.exists(numbers, lambda n: band(F.slice("h", at, WINDOW), n).isin(listed)))
    hits = F.when(F.exists("h", lambda h: h.isin(pairs)), hits).otherwise(F.array().cast("array<int>"))
    hit = texts.select("id", "h", spdx_licenses(F.coalesce("text", F.lit(""))).alias("spdx"), hits.alias("hits"))

    def near(at, phrase, reach, share):
        wanted = sorted(set(shingles[phrase]))
        around = F.slice("h", F.greatest(at - reach, F.lit(1)), F.lit(WINDOW + 2 * reach))
        return F.size(F.array_intersect(F.array(*[F.lit(h) for h in wanted]), around)) >= share * len(wanted)

    def contained(wording, kept, absent):
        def holds(at):
            reach = len(shingles[wording])
            held = near(at, wording, reach, containment)
            for phrase in kept:
                held = held & near(at, phrase, reach, 1.0)
            for phrase in absent:
                held = held & ~near(at, phrase, CLOSE, containment)
            return held
        return F.exists("hits", holds)

    found = F.array(*[F.when(contained(*rest), F.lit(name)) for name, *rest in notices])
    # notices are only compared where a window retrieved something
    names = F.when(F.size("hits") > 0, F.array_compact(found)).otherwise(F.array().cast("array<string>"))
    return hit.select("id", F.array_sort(F.array_distinct(F.concat(names, "spdx"))).alias("licenses")) \
        .withColumn("n_licenses", F.size("licenses").cast("bigint"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices of every document."""
    return scan_licenses(read_corpus_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")
