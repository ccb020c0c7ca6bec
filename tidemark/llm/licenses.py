"""License statements in documents, found by MinHash bands and confirmed by shingle containment.

Documents and license texts are cut into overlapping windows of words.  A
window's keys are the smallest of its shingle hashes under several orders; a
document's window that shares a key with a license's window makes the license a
candidate.  Of licenses with much the same text, those count whose own words the
document holds.  Built from column functions only.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.expressions import let

SHINGLE_WORDS = 5
CONTAINED = 0.8
# Windows of long license texts, in shingles.  A statement of at least LONG_TEXT words with 0.8 of a
# license's shingles holds two windows or more that agree with it in over half of theirs: all of
# their BANDS keys differ with a probability below 0.4 ** (2 * BANDS), 2 in 100,000.
WINDOW, STEP, BANDS = 12, 8, 6
LONG_TEXT = 28
MAX_LICENSES = 500

# Public license statements and the opening words of public license texts.
LICENSES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ],
    "ISC": [
        f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
        for both in ("and", "and/or")
    ],
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, '
        "and transmit the Software, and to prepare derivative works of the Software",
    ],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter "
        "it and redistribute it freely, subject to the following restrictions:",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "EPL-1.0": ["made available under the terms of the Eclipse Public License v1.0"],
    "EPL-2.0": [f"made available under the terms of the Eclipse Public License {version}" for version in ("2.0", "v2.0", "v. 2.0")],
    "CDDL-1.0": ["The contents of this file are subject to the terms of the Common Development and Distribution License"],
    "EUPL-1.2": ["Licensed under the EUPL, Version 1.2"],
    "CC0-1.0": [
        "Licensed under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
        "this software to the public domain worldwide.",
    ],
}

# The GNU licenses differ in a word of their title and in their version; statements can leave the version out.
for short_name, title, versions in (("GPL", "General", ("1", "2", "3")), ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", ("3",))):
    line = f"This work is licensed under the GNU {title} Public License"
    terms = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title} Public License"
    publisher = "as published by the Free Software Foundation"
    LICENSES[short_name] = [line, f"{terms} {publisher}"]
    for version in versions:
        LICENSES[f"{short_name}-{version if '.' in version else version + '.0'}"] = [
            f"{line}, version {version}.",
            f"{terms} {publisher}, either version {version} of the License, or (at your option) any later version.",
            f"{terms} version {version} {publisher}.",
        ]

for code, title in (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for version, area in (("3.0", "Unported"), ("4.0", "International")):
        name = title.replace("NoDerivatives", "NoDerivs") if version == "3.0" else title
        LICENSES[f"CC-{code}-{version}"] = [
            f"Licensed under CC {code} {version}.",
            *(f"licensed under {article} Creative Commons {name} {version} {area} License" for article in ("a", "the")),
        ]


def license_texts(spark: SparkSession) -> DataFrame:
    """The built-in statements as ``license`` and ``text``."""
    return spark.createDataFrame([(name, text) for name, texts in LICENSES.items() for text in texts], "license string, text string")


def shingle_hashes(text: Column) -> Column:
    """A hash for each run of five words (letters and digits, in lower case)."""
    plain = F.btrim(F.regexp_replace(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    hashes = lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *[F.get(w, i + k) for k in range(1, SHINGLE_WORDS)]),
    )
    return let(F.split(plain, " "), hashes)


def window_keys(hashes: Column, step: int) -> Column:
    """The band keys of all full windows of shingle hashes."""
    # Hashes are random bits: flipping some of them gives another order, whose smallest element is the key.
    flips = [(i * 0x5851F42D4C957F2D + 0x14057B7EF767814F) % (1 << 63) for i in range(BANDS)]
    keys = lambda window: F.array(*[F.array_min(F.transform(window, lambda h: h.bitwiseXOR(F.lit(flip)))) for flip in flips])
    starts = F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1, F.lit(step))
    found = F.flatten(F.transform(starts, lambda start: let(F.slice(hashes, start, WINDOW), keys)))
    return F.when(F.size(hashes) >= WINDOW, found).otherwise(F.expr("cast(array() as array<bigint>)"))


def close_texts(texts: list[tuple[str, set[int]]]) -> list[list[tuple[int, set[int], set[int]]]]:
    """For each text, those of other licenses that hold over half of its shingles: their
    number, the shingles that only the text has and those that only they have."""
    return [
        [(j, own - others, others - own) for j, (other, others) in enumerate(texts) if other != name and 2 * len(own & others) > len(own)]
        for name, own in texts
    ]


def scan_licenses(docs: DataFrame, licenses: DataFrame, text: str = "text", found: str = "licenses") -> DataFrame:
    """``docs`` with an array column ``found`` of the licenses stated in each whole text.

    ``licenses`` has ``license`` and ``text``; a license can have several
    texts.  A text counts as stated when the document holds at least 0.8 of its
    five-word shingles.  Where texts of several licenses match the same passage,
    the one that matches best counts.  Null, empty and very short texts state
    none; license texts of fewer than five words are left out.  A column named
    ``found`` is replaced.
    """
    texts = licenses.select("license", shingle_hashes(F.coalesce("text", F.lit(""))).alias("shingles")).where(F.size("shingles") > 0)
    short = F.size("shingles") < LONG_TEXT - SHINGLE_WORDS + 1
    known = texts.select("license", F.array_distinct("shingles").alias("shingles"), F.when(short, F.col("shingles")).otherwise(window_keys(F.col("shingles"), 1)).alias("keys"), short.alias("short"))
    rows = known.limit(MAX_LICENSES + 1).collect()
    if len(rows) > MAX_LICENSES:
        raise ValueError(f"more than {MAX_LICENSES} license texts; scan them in several calls")
    none = F.expr("cast(array() as array<string>)")
    if not rows:
        return docs.withColumn(found, none)
    # Short texts are windows of one shingle, whose only key is its hash.
    of = lambda is_short: sorted({key for row in rows if row["short"] == is_short for key in row["keys"]})
    hits = lambda h: F.concat(F.filter(h, lambda x: x.isin(of(True))), F.filter(window_keys(h, STEP), lambda x: x.isin(of(False))))
    longs = lambda values: F.array(*map(F.lit, values))

    rivals = close_texts([(row["license"], set(row["shingles"])) for row in rows])

    def share(own: set[int], h: Column) -> Column:
        """How much of what sets a text apart the document holds; a text within another has nothing of its own."""
        return F.size(F.array_intersect(longs(sorted(own)), h)) / len(own) if own else F.lit(0.5)

    def outdone(i: int, h: Column, matched: Column) -> Column:
        """Whether another license's text explains the passage better."""
        better = [F.array_contains(matched, j) & (share(own, h) <= 0.5) & (share(others, h) > share(own, h)) for j, own, others in rivals[i]]
        return reduce(or_, better, F.lit(False))

    def stated(h: Column, keys: Column) -> Column:
        checks = [
            F.when(
                F.arrays_overlap(keys, longs(sorted(set(row["keys"])))) & (F.size(F.array_intersect(longs(row["shingles"]), h)) >= CONTAINED * len(row["shingles"])),
                F.lit(i),
            )
            for i, row in enumerate(rows)
        ]
        names = lambda matched: F.array(*[F.when(F.array_contains(matched, i) & ~outdone(i, h, matched), F.lit(row["license"])) for i, row in enumerate(rows)])
        best = lambda matched: F.when(F.size(matched) == 0, none).otherwise(F.sort_array(F.array_distinct(F.array_compact(names(matched)))))
        return let(F.array_compact(F.array(*checks)), best)

    whole = F.coalesce(F.col(text), F.lit(""))
    scan = lambda h: let(hits(h), lambda keys: F.when(F.size(keys) == 0, none).otherwise(stated(h, keys)))
    return docs.withColumn(found, let(shingle_hashes(whole), scan))
