"""The licence of every file: its own notice, or that of the nearest folder above it.

Whole files and the comments they begin with are compared with full licence texts, paragraphs and lines
with the usual notices and titles, all by the cosine of TF-IDF vectors. SPDX tags are taken as they
stand. A folder's licence is that of the licence text among its files; files without a notice take it
from the nearest folder above them that has one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_learn.llm.storage import stored
from tabular_learn.llm.text_columns import words as words_of

_GNU = "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version."
#: Notices and titles by SPDX identifier, as they stand in file headers and licence files.
NOTICES = {
    "AGPL-3.0": (_GNU.format("program", "Affero General Public License", "3"), "GNU Affero General Public License Version 3, 19 November 2007", "GNU Affero General Public License"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at',
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "Apache License",
    ),
    "BSD-3-Clause": ("Redistribution and use in source and binary forms, with or without modification, are permitted", "BSD 3-Clause License"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0 Creative Commons Attribution International", "Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International Public License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    "GPL-1.0-or-later": ("GNU General Public License",),  # any version may be chosen if none is named
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2", _GNU.format("program", "General Public License", "2"), "GNU General Public License Version 2, June 1991"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3", _GNU.format("program", "General Public License", "3"), "GNU General Public License Version 3, 29 June 2007"),
    "LGPL-2.1": (_GNU.format("library", "Lesser General Public License", "2.1"), "GNU Lesser General Public License Version 2.1, February 1999"),
    "LGPL-3.0": (_GNU.format("library", "Lesser General Public License", "3"), "GNU Lesser General Public License Version 3, 29 June 2007"),
    "MIT": (
        "Released under the MIT License",
        "MIT License",
        "The MIT License (MIT)",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
    "proprietary": ("All rights reserved",),
}
#: Only files, paragraphs and lines that match this are compared.
TELLING = r"(?i)licen[sc]|rights\s+reserved|redistribution|creative\s+commons|permission\s+(is\s+hereby\s+granted|to\s+use)|free\s+software|unencumbered"
MIN_COSINE = 0.8
LENGTH = -1  # in place of a template's number: the vector's own length
#: A file speaks for its folder if it has such a name, or if its notice makes up this share of its words.
LICENCE_FILE_NAMES = "(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$"
LICENCE_FILE_SHARE = 0.5
#: Who holds the copyright says nothing about the licence.
_HOLDER = r"(?im)^[^a-z0-9\n]*copyright\b[^\n]*?(?=all rights reserved|$)"
_COMMENT = r"^\s*(#|//|/?\*|--|;|%|<!--)"
_PART = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
_SPDX = rf"SPDX-License-Identifier:[ \t]*({_PART}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_PART})*)"


def licence_texts() -> dict[str, tuple[str, ...]]:
    """Full licence texts by SPDX identifier."""
    folder = resources.files(__package__) / "licence_texts"
    return {f.name.removesuffix(".txt"): (f.read_text("utf-8"),) for f in folder.iterdir() if f.name.endswith(".txt")}


def template_weights(templates: dict[str, tuple[str, ...]]) -> list[list[tuple[str, str, float, float]]]:
    """Licence, word, its inverse document frequency and its weight in a vector of length 1, template by template."""
    counts = [(name, Counter(re.findall(r"[a-z0-9]+", re.sub(_HOLDER, " ", text).lower()))) for name, texts in templates.items() for text in texts]
    used = Counter(word for _, word in {(name, w) for name, words in counts for w in words})
    out = []
    for name, words in counts:
        idf = {w: 1 + math.log(len(templates) / used[w]) for w in words}
        length = math.sqrt(sum((n * idf[w]) ** 2 for w, n in words.items()))
        out.append([(name, w, idf[w], n * idf[w] / length) for w, n in words.items()])
    return out


def _units(text: Column) -> Column:
    """What is compared: ``full`` (with licence texts, else with notices) and ``text``."""
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda x: ~x.rlike(_COMMENT)), True).cast("int")
    header = F.array_join(F.slice(lines, 1, F.when(code > 0, code - 1).otherwise(F.size(lines))), "\n")
    apart = F.regexp_replace(text, r"(?m)(^[ \t]*(?:#|//|/?\*|--|;|%)[^\n]*\n)(?=[ \t]*[A-Za-z0-9_@{(])", "$1\n")  # code begins a paragraph
    short = F.array_distinct(F.concat(F.split(apart, r"\n[^\p{L}\p{N}\n]*(?=\n)"), lines))
    unit = lambda full: lambda x: F.struct(F.lit(full).alias("full"), x.alias("text"))
    units = F.concat(F.transform(F.array_distinct(F.array(text, header)), unit(True)), F.transform(short, unit(False)))
    return F.filter(units, lambda u: u["text"].rlike(TELLING))


def notices(files: DataFrame) -> DataFrame:
    """The best matching licence of each ``path``: ``licence``, ``cosine`` and ``share``.

    ``share`` is the part of the file's words that stand in the matching part. Words that no template
    uses count as much as the rarest template word does. A reservation of all rights counts only
    where no licence is given.
    """
    entries = [
        (full, form, *entry)
        for full, templates in ((False, NOTICES), (True, licence_texts()))
        for form, weights in enumerate(template_weights(templates))
        for entry in weights
    ]
    words = {(full, word): idf for full, _, _, word, idf, _ in entries}
    entries += [(full, LENGTH, None, word, idf, None) for (full, word), idf in words.items()]
    known = files.sparkSession.createDataFrame(pa.table([pa.array(c) for c in zip(*entries)], ["full", "form", "licence", "word", "idf", "weight"]))
    rarest = F.when(F.col("full"), 1 + math.log(len(licence_texts()))).otherwise(1 + math.log(len(NOTICES)))
    n_words = F.size(words_of(F.col("text"))).alias("n_words")
    # Texts are shuffled once, by row; all that is counted for a row after that stays in its task. Numbers about a text
    # are worked out before it is cut up: next to explode they'd be worked out for each part.
    row = F.monotonically_increasing_id().alias("row")
    telling = files.where(F.col("text").rlike(TELLING)).select(row, "path", "text").repartition("row").select("row", "path", "text", n_words)
    units = telling.select("row", "path", "n_words", F.posexplode(_units(F.col("text"))).alias("unit", "u"))
    key = ["row", "path", "n_words", "unit", "full", "in_unit"]
    told = _plain_words(F.regexp_replace("u.text", _HOLDER, " ")).alias("told")
    sized = units.select("row", "path", "n_words", "unit", "u.full", F.size(_plain_words(F.col("u.text"))).alias("in_unit"), told)
    counted = sized.select(*key, F.explode("told").alias("word")).groupBy(*key, "word").agg(F.count("*").alias("n"))
    own, form = F.col("n") * F.coalesce("idf", rarest), F.coalesce("form", F.lit(LENGTH)).alias("form")
    product = F.when(form == LENGTH, own * own).otherwise(own * F.col("weight"))
    dots = counted.join(F.broadcast(known), ["full", "word"], "left").groupBy(*key, form, "licence").agg(F.sum(product).alias("dot"))
    match = F.when(F.col("form") != LENGTH, F.struct("licence", "dot"))
    units = dots.groupBy(*key).agg(F.sum(F.when(F.col("form") == LENGTH, F.col("dot"))).alias("squares"), F.collect_list(match).alias("matches"))
    scored = units.select("path", "n_words", "in_unit", "squares", F.inline("matches")).select(
        "path", "n_words", "in_unit", "licence", (F.col("dot") / F.sqrt("squares")).alias("cosine")
    )
    tag = F.regexp_extract("text", _SPDX, 1)
    tagged = files.where(F.col("text").rlike(_SPDX)).select("path", n_words, F.lit(2).alias("in_unit"), tag.alias("licence"), F.lit(2.0).alias("cosine"))
    best = F.struct(
        (F.col("licence") != "proprietary").alias("given"),
        F.round("cosine", 2).alias("near"),
        "in_unit",  # of equally near parts the longest says most
        F.least(F.round("cosine", 9), F.lit(1.0)).alias("cosine"),  # sums of the same numbers differ in their last digits
        "licence",
        (F.col("in_unit") / F.greatest("n_words", "in_unit")).alias("share"),
    )
    found = scored.where(F.col("cosine") >= MIN_COSINE).unionByName(tagged)
    return found.groupBy("path").agg(F.max(best).alias("best")).select("path", "best.cosine", "best.licence", "best.share")


def _plain_words(line: Column) -> Column:
    return F.array_remove(F.split(F.lower(line), "[^a-z0-9]+"), "")


def _parent(path: Column) -> Column:
    """The folder of a path; empty for the top."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def file_licences(files: DataFrame) -> DataFrame:
    """The licence of each file, from columns ``path`` (parts joined by ``/``) and ``text``.

    Returns one row per input row: ``path``, ``licence`` (null if neither the file nor a folder above
    it has one), ``cosine`` of the file's own notice and ``inherited_from`` (the folder, else null).
    Rows that repeat a path count as one file; rows without a path and null texts have no notice, the
    former nothing to inherit from either. Among equally good notices the last name wins.
    """
    own = stored(notices(files.select("path", "text").where("path is not null")), "notices")
    speaks = own.where((F.col("share") >= LICENCE_FILE_SHARE) | F.col("path").rlike(LICENCE_FILE_NAMES))
    licensed = speaks.groupBy(_parent(F.col("path")).alias("above")).agg(F.max(F.struct("cosine", "licence"))["licence"].alias("folder_licence"))
    folders = files.where("path is not null").select(_parent(F.col("path")).alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    nearest = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(licensed, "above")
        .groupBy("folder")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "folder_licence")).alias("nearest"))
    )
    rows = files.select("path", _parent(F.col("path")).alias("folder"))
    found = rows.join(own.drop("share"), "path", "left").join(nearest, "folder", "left")
    inherited = F.when(F.col("licence").isNull(), F.col("nearest.above"))
    return found.select("path", F.coalesce("licence", "nearest.folder_licence").alias("licence"), "cosine", inherited.alias("inherited_from"))
