"""Licence notices in documents, by the word bigrams they share with known notices."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paymatch.llm.tables import text_key, with_keys_in
from paymatch.sources.tables import write_and_reload

# Common notices of well-known licences, with their SPDX identifiers.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Released under the Apache License 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
)


# Full licence texts, named by SPDX identifier.
FULL_TEXTS = tuple((path.stem, path.read_text(encoding="utf-8")) for path in sorted((Path(__file__).parent / "licenses").glob("*.txt")))


def _words_by_line(text: Column) -> Column:
    """Lower-case runs of letters and digits, with one space or more between them; lines are kept."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def _bigrams(words_by_line: Column) -> Column:
    """Pairs of neighbouring words, also across lines."""
    words = F.split(F.trim(F.regexp_replace(words_by_line, r"\s+", " ")), " ")
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))


def notice_templates(spark: SparkSession, notices: tuple[tuple[str, str], ...] = NOTICES + FULL_TEXTS) -> DataFrame:
    """The different word pairs of each notice: its length, how many there are, how many of them
    occur once, and the place of those that do; the place of others is null."""
    table = spark.createDataFrame([(k, *n) for k, n in enumerate(notices)], "notice int, license string, notice_text string")
    pairs = table.withColumn("pairs", _bigrams(_words_by_line(F.col("notice_text"))))
    pairs = pairs.select("notice", "license", F.size("pairs").alias("span"), F.posexplode("pairs").alias("at", "pair"))
    places = pairs.groupBy("notice", "license", "span", "pair").agg(F.when(F.count("*") == 1, F.min("at")).alias("at"))
    notice = Window.partitionBy("notice")
    return places.withColumns({"notice_size": F.count("*").over(notice), "once": F.count("at").over(notice)})


def _best_stretch(places: Column, weight: Column, least: float) -> Column:
    """The run of shared pairs, from ``first`` to ``last``, with the greatest gain: each shared pair
    adds ``weight`` and each pair of text from the first to the last takes ``least`` away."""

    def extend(state: Column, place: Column) -> Column:
        longer = state["gain"] + weight - least * (place["place"] - state["last"]["place"])
        alone = weight - least
        first = F.when(longer > alone, state["first"]).otherwise(place)
        gain = F.greatest(longer, alone)
        best = F.when(gain > state["best"]["gain"], F.struct(gain.alias("gain"), first.alias("first"), place.alias("last"))).otherwise(state["best"])
        return F.struct(gain.alias("gain"), first.alias("first"), place.alias("last"), best.alias("best"))

    start = places[0]
    none = F.struct(F.lit(-1.0).alias("gain"), start.alias("first"), start.alias("last"))
    state = F.struct(F.lit(-1e9).alias("gain"), start.alias("first"), start.alias("last"), none.alias("best"))
    return F.aggregate(places, state, extend, lambda state: state["best"])


def scan_licenses(documents: DataFrame, templates: DataFrame, least: float = 0.8) -> DataFrame:
    """Licence notices found: doc_id, line_no, license and score, one row for each line where one begins.

    Needs columns doc_id and text. Notices may be wrapped over lines, stand within a
    paragraph or fill the document; line_no is 0 in a text of one line. The score is the Dice
    coefficient of the different word pairs of a notice and of a stretch of text, whose
    foreign words count against it; the best notice of at least ``least`` is reported, ties
    going to the longer one. Null, empty and one-word texts have no pairs and no notices.
    Repeated rows are reported once.

    Sets of that score differ in size by a bounded factor. So texts are compared only with
    notices that are not too long for them, and stretches only with notices of about their size.
    """
    # To reach that score, a text must share this part of a notice's pairs, so it has one of any larger rest.
    needed = least / (2 - least)
    missing = (1 - needed) * F.col("notice_size") + 1e-6
    longest = F.row_number().over(Window.partitionBy("notice").orderBy(F.desc(F.length("pair")), "pair"))
    marks = templates.withColumn("rank", longest).where(F.col("rank") <= F.floor(missing) + 1)
    marks = [r.pair for r in marks.select("pair").distinct().collect()]  # of the fixed template list
    texts = documents.select("doc_id", text_key(F.col("text")).alias("text_key"), _words_by_line(F.col("text")).alias("words"))
    marked = texts.withColumn("pairs", _bigrams(F.col("words"))).where(F.arrays_overlap("pairs", F.lit(marks)))
    count = lambda line: F.when(F.trim(line) == "", 0).otherwise(F.size(F.split(F.trim(line), " +")))
    lines = F.flatten(F.transform(F.split("words", "\n"), lambda line, k: F.array_repeat(k + 1, count(line))))
    lines = F.when(F.instr("words", "\n") > 0, lines).otherwise(F.array_repeat(F.lit(0), F.size("pairs")))
    zipped = F.arrays_zip(F.col("pairs").alias("pair"), lines.alias("line_no"))
    placed = marked.select("doc_id", "text_key", F.size("pairs").alias("text_size"), F.posexplode(zipped).alias("place", "found"))
    placed = placed.select("doc_id", "text_key", "text_size", "place", F.col("found.pair").alias("pair"), F.col("found.line_no").alias("line_no"))
    shared = placed.join(F.broadcast(templates.where("at IS NOT NULL")), "pair").where(F.col("text_size") >= needed * F.col("notice_size") - 1e-6)
    # Pairs of one copy imply nearly the same start; stretches overlap by half, so words put in or left out part none.
    stretch = F.floor((F.col("place") - F.col("at")) / F.greatest(F.col("span") / 2, F.lit(1)))
    shared = shared.withColumn("stretch", F.explode(F.array(stretch, stretch - 1)))
    near = shared.groupBy("doc_id", "text_key", "notice", "license", "notice_size", "once", "stretch").agg(
        F.size(F.collect_set("at")).alias("n"), F.sort_array(F.collect_set(F.struct("place", "line_no"))).alias("places")
    )
    near = near.where(F.col("n") >= F.col("once") - missing)
    near = near.withColumn("best", _best_stretch(F.col("places"), 2 * F.col("notice_size") / F.col("once"), least))
    near = near.select(
        "doc_id", "text_key", "notice", "license", "notice_size", F.col("best.first.line_no").alias("line_no"),
        F.col("best.first.place").alias("start"), (F.col("best.last.place") - F.col("best.first.place") + 1).alias("length"),
    )
    near = write_and_reload(near.where(F.col("length") >= needed * F.col("notice_size") - 1e-6).distinct(), "licence-stretches")

    notices = templates.groupBy("notice").agg(F.collect_set("pair").alias("notice_pairs"))
    texts = with_keys_in(texts, near, ["doc_id", "text_key"]).withColumn("pairs", _bigrams(F.col("words"))).drop("words")
    same = F.col("t.doc_id").eqNullSafe(F.col("n.doc_id")) & (F.col("t.text_key") == F.col("n.text_key"))
    compared = near.alias("n").join(texts.alias("t"), same).select("n.*", F.array_distinct(F.slice("pairs", F.col("start") + 1, F.col("length"))).alias("own"))
    size = F.size("own")
    compared = compared.where(size.between(needed * F.col("notice_size") - 1e-6, F.col("notice_size") / needed + 1e-6))
    compared = compared.join(F.broadcast(notices), "notice").withColumn("n", F.size(F.array_intersect("own", "notice_pairs")))
    scored = compared.withColumn("score", 2 * F.col("n") / (size + F.col("notice_size"))).where(F.col("score") >= least)
    best = F.row_number().over(Window.partitionBy("doc_id", "text_key", "line_no").orderBy(F.desc("score"), F.desc("n"), "notice"))
    return scored.withColumn("best", best).where("best = 1").select("doc_id", "line_no", "license", "score")
