"""Search for licence notices in texts, in DataFrame functions only.

A text becomes the sequence of its hashed five-word shingles, and that a
sequence of short overlapping windows.  Each window gets a MinHash per band,
as does every window of the licence templates, and equal values retrieve
candidates.  Windows are as short as the shortest notices, so that a notice of
a single shingle still meets its template in one of the bands with a
probability of 99 %, and longer ones practically always.  Then the share of
the template's shingles found around the window decides.

Templates are few and short, so their bands are broadcast: texts are scanned
where they are read, and only matches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5  # words
WINDOW = 4  # shingles
STRIDE = 3  # shingles from one window of a text to the next
BANDS = 16  # 1 - (1 - 1 / WINDOW) ** BANDS = 0.99
BROADCAST_BYTES = 1 << 20  # of templates; more are joined by a shuffle

# Usual notices of common licences.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "GPL": "it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "LGPL": "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "MIT": "Released under the MIT License.",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def notices(spark: SparkSession) -> DataFrame:
    """The notices above as ``license`` and ``notice``."""
    return spark.createDataFrame(list(NOTICES.items()), "license string, notice string")


def shingles(text: Column) -> Column:
    """Hashes of a text's shingles in order; null below five words and for null."""
    words = F.array_remove(F.split(F.lower(text), r"[^a-z0-9\x{80}-\x{10FFFF}]+"), "")
    hashed = F.transform(F.array(words), lambda w: F.when(F.size(w) >= SHINGLE, F.transform(
        F.sequence(F.lit(0), F.size(w) - SHINGLE),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)]))))
    return F.get(hashed, F.lit(0))


def windows(texts: DataFrame, stride: int) -> DataFrame:
    """Each window of the texts' shingles ``all``: its ``begin`` and shingles ``s0``, ``s1``, ...

    At a text's end, where there are fewer, the first one takes their place.
    """
    begins = texts.withColumn("begin", F.explode(
        F.sequence(F.lit(0), F.size("all") - 1, F.lit(stride))))
    first = F.get("all", F.col("begin"))
    return begins.select("*", *[F.coalesce(F.get("all", F.col("begin") + k), first).alias(f"s{k}")
                                for k in range(WINDOW)])


def bands() -> Column:
    """The MinHash of a window in each band, with the band's number in the last four bits.

    A band orders hashes by their difference from a number of its own.
    """
    # As signed numbers; half of them flip the sign, so hashes of either sign can be the least.
    masks = [(0x9E3779B97F4A7C15 * (2 * band + 1) + (1 << 63)) % (1 << 64) - (1 << 63) for band in range(BANDS)]
    return F.array(*[
        F.least(*[F.col(f"s{k}").bitwiseXOR(F.lit(mask)) for k in range(WINDOW)])
        .bitwiseAND(F.lit(-BANDS)).bitwiseOR(F.lit(band)) for band, mask in enumerate(masks)])


def find_licenses(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", containment: float = 0.8) -> DataFrame:
    """``id``, ``license`` and ``containment`` of every licence found in a row of ``docs``.

    A licence is found where the text holds at least ``containment`` of the
    shingles of its ``notice`` within about twice the notice's length; of
    several such places or notices the best counts.  Texts that are null or
    shorter than five words hold nothing, and such notices are never found.
    Rows that share an id are taken together.
    """
    known = templates.select("license", shingles(F.col("notice")).alias("all")).where("all is not null")
    known = known.withColumn("wanted", F.array_distinct("all"))
    known = windows(known, 1).select("license", "wanted", F.explode(bands()).alias("band")).distinct()
    texts = docs.select(F.col(id_col).alias("id"), shingles(F.col(text_col)).alias("all"))
    seen = (windows(texts.where("all is not null"), STRIDE)
            .select("id", "all", "begin", F.explode(bands()).alias("band")))
    size = templates.agg(F.sum(F.octet_length("notice"))).first()[0] or 0
    known = F.broadcast(known) if size <= BROADCAST_BYTES else known
    near = F.slice("all", F.greatest(F.lit(1), F.col("begin") + 1 - F.size("wanted")),
                   2 * F.size("wanted") + WINDOW)
    share = F.size(F.array_intersect("wanted", near)) / F.size("wanted")
    return (seen.join(known, "band").select("id", "license", share.alias("containment"))
            .where(F.col("containment") >= containment)
            .groupBy("id", "license").agg(F.max("containment").alias("containment")))
