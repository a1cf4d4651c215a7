"""Finding licence notices in whole texts.

Texts are read as overlapping windows a little longer than a notice. Windows
and notices with an equal MinHash in any band are candidates, and a match is a
window that holds at least 80% of a notice's five-word shingles. Such a window
has a Jaccard similarity of at least 0.47 with the notice, so 24 bands of one
hash miss it with a chance below one in a million. A notice of fewer than five
words is one shingle of its own length, sought among the text's shingles of
that length. Licences of one family differ in a word or a version only, so a
notice can name words that must stand in the window whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.rows import documents
from tabwright.session import saved

WIDTH = 5
CONTAINED = 0.8
BANDS = 24

NOTICE_COLUMNS = "license string, notice string, named string"
#: Names as short notices give them, whatever words lead to them, and opening sentences of public licences, and the words (five at least) that tell each from its relatives.
NOTICES = [
    ("All rights reserved", "All rights reserved.", None),
    ("MIT", "the MIT License", None),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction", None),
    ("MIT", "SPDX-License-Identifier: MIT", None),
    ("BSD", "BSD 2-Clause License", None),
    ("BSD", "BSD 3-Clause License", None),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache License, Version 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3.", "General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2.", "General Public License, version 2"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation", "the GNU General Public License"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1.", "Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3.", "Lesser General Public License, version 3"),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
             "Public License as published by the Free Software Foundation", "GNU Lesser General Public License"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3.", "Affero General Public License, version 3"),
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
             "Public License as published by the Free Software Foundation", "GNU Affero General Public License"),
    ("ISC", "the ISC License", None),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies", None),
    ("Unlicense", "This is free and unencumbered software released into the public domain.", None),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met", None),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0", None),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0", None),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "Attribution-ShareAlike 4.0 International"),
    ("CC-BY-4.0", "CC BY 4.0", None),
    ("CC0-1.0", "CC0 1.0", None),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to", None),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "Creative Commons Attribution 4.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Public License, v. 2.0"),
]


def words(text: str) -> Column:
    """The words of a text column. Case and punctuation don't count; null has one empty word."""
    return F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")


def with_shingles(rows: DataFrame) -> DataFrame:
    """``rows`` with hashes of the shingles of ``width`` words, in order, as ``shingles`` in place of the ``words``."""
    word = lambda i, k: F.when(F.col("width") > k, F.get(F.col("words"), i + k))  # a null leaves the hash as it is
    shingles = F.transform(F.sequence(F.lit(0), F.size("words") - F.col("width")),
                           lambda i: F.xxhash64(*[word(i, k) for k in range(WIDTH)]))
    shingles = F.when(F.size("words") >= F.col("width"), shingles).otherwise(F.array().cast("array<bigint>"))
    return rows.withColumn("shingles", shingles).drop("words")


def bands(shingles: Column) -> Column:
    """The smallest hash of the shingles under each of the band's own hash functions, with the band's number."""
    hashed = lambda band: lambda shingle: F.xxhash64(F.lit(band), shingle)
    least = [F.array_min(F.transform(shingles, hashed(b))) for b in range(BANDS)]
    return F.array(*[F.struct(F.lit(b).alias("band"), v.alias("least")) for b, v in enumerate(least)])


def find_notices(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """``doc_id, license, start_word, containment`` for each notice (``license, notice, named``) in ``docs`` (``doc_id, text``).

    A notice counts once for each document; ``start_word`` is where the best of its windows begins. The words in
    ``named``, if any, must be in the window without a change. The notices are a
    short list given by the caller, so their tables are broadcast. Texts without a shingle of any notice can't
    match and are left out before any window is built.
    """
    known = notices.withColumn("words", words("notice")).where(F.get("words", F.lit(0)) != "")
    known = with_shingles(known.withColumn("width", F.least(F.lit(WIDTH), F.size("words")))).withColumnRenamed("shingles", "all")
    known = with_shingles(known.withColumn("words", words("named"))).withColumnRenamed("shingles", "needed")
    known = saved(known.select("license", "notice", "width", "needed", F.array_distinct("all").alias("wanted"),
                               F.size("all").alias("length")), "notices")
    any_of = known.groupBy("width").agg(F.array_distinct(F.flatten(F.collect_list("wanted"))).alias("any_of"))
    lengths = known.select("width", "length").distinct()

    hits = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words("text").alias("words"))
    hits = with_shingles(hits.join(F.broadcast(any_of))).where(F.arrays_overlap("shingles", "any_of"))
    step = F.greatest(F.lit(1), F.floor(F.col("length") / 2)).cast("int")
    windows = (hits.join(F.broadcast(lengths), "width")
               .withColumn("at", F.explode(F.sequence(F.lit(1), F.size("shingles"), step)))
               .withColumn("window", F.slice("shingles", F.col("at"), F.col("length") + step - 1))
               .where(F.arrays_overlap("window", "any_of")).select("doc_id", "row", "length", "at", "window"))
    looked_up = known.select("license", "notice", "wanted", "needed", "length", F.explode(bands(F.col("wanted"))).alias("b")).select("*", "b.*").drop("b")
    found = (windows.withColumn("b", F.explode(bands(F.col("window")))).select("*", "b.*").drop("b")
             .join(F.broadcast(looked_up), ["length", "band", "least"]))
    share = F.size(F.array_intersect("window", "wanted")) / F.size("wanted")
    matched = found.withColumn("containment", share).where(
        (F.col("containment") >= CONTAINED) & (F.size(F.array_except("needed", "window")) == 0))
    return matched.groupBy("doc_id", "row", "license", "notice").agg(
        F.max_by(F.struct((F.col("at") - 1).alias("start_word"), "containment"), F.struct("containment", -F.col("at"))).alias("best")
    ).select("doc_id", "license", "notice", "best.start_word", "best.containment")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    notices = spark.createDataFrame(NOTICES, NOTICE_COLUMNS)
    return find_notices(documents(spark, folder, "doc_id", "text"), notices)
