"""Licences named or quoted in documents.

Texts are cut into sentences, each normalised sentence is looked up among
known licence sentences, and the document's sequence of known sentences is
held against ordered rules. A rule is a run of sentences that identifies a
licence; sentences it has used are spent, so the rules of long texts come
before those of the notices they contain.

All of it happens within the document's row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licence sentences, by a short name. Case, punctuation and line breaks do
#: not matter.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "mit-notice": "Released under the MIT License.",
    "mit-notice-licensed": "Licensed under the MIT License.",
    "mit-title": "MIT License",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice-kept": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc0-work": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
}

#: Licences by the run of sentences that identifies them, in order of
#: precedence.
RULES = (
    ("MIT", ("mit-title", "mit-grant", "mit-notice-kept")),
    ("MIT", ("mit-grant", "mit-notice-kept")),
    ("Apache-2.0", ("apache-header", "apache-copy", "apache-as-is")),
    ("BSD-3-Clause", ("bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-source", "bsd-binary")),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-hope")),
    ("GPL-2.0-or-later", ("gpl2-free", "gpl-hope")),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("GPL-2.0-or-later", ("gpl2-free",)),
    ("Apache-2.0", ("apache-header",)),
    ("Apache-2.0", ("apache-notice",)),
    ("ISC", ("isc-grant",)),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-licensed",)),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC-BY-4.0", ("cc-by-work",)),
    ("CC0-1.0", ("cc0-work",)),
)

#: Text up to the end of a sentence; a blank line ends one too.
_SENTENCE_END = r"(?<=[.!?:])\s+|\n\s*\n"


def normalised(sentence: Column) -> Column:
    """Lower-case letters and digits with single spaces between words."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _known(sentences: dict[str, str], spark: SparkSession) -> tuple[Column, dict[str, list[str]]]:
    """A map from what stands between two ends of sentences, normalised, to
    its name, and the names of the pieces of each sentence that has an end
    within itself, as in "v. 2.0"."""
    rows = spark.createDataFrame(list(sentences.items()), "name string, sentence string")
    cut = rows.select("name", F.transform(F.split("sentence", _SENTENCE_END), normalised).alias("pieces")).collect()
    names = {r["pieces"][0]: r["name"] for r in cut if len(r["pieces"]) == 1}
    divided = {
        r["name"]: [names.setdefault(piece, f"{r['name']}/{i}") for i, piece in enumerate(r["pieces"])]
        for r in cut if len(r["pieces"]) > 1
    }
    return F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), divided


def find_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sentences: dict[str, str] = SENTENCES,
    rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES,
) -> DataFrame:
    """``(id_col, licenses, sentences)`` for every row with a known licence
    sentence: the licences found, in order of the rules and each once, and the
    names of the known sentences in order of the text.

    A sentence is also recognised if it is the first or last line of what the
    punctuation joins, as with a notice below a heading. Known sentences that
    no rule accounts for leave ``licenses`` empty. NULL and empty texts have
    no sentences. Repeated rows each get their row; other columns are not read.
    """
    known, divided = _known(sentences, docs.sparkSession)

    def name(sentence: Column) -> Column:
        lines = F.split(F.trim(sentence), r"\s*\n\s*")
        whole = known[normalised(sentence)]
        return F.when(F.size(lines) == 1, whole).otherwise(
            F.coalesce(whole, known[normalised(F.element_at(lines, -1))], known[normalised(lines[0])])
        )

    # Unknown sentences keep their place until divided ones are put together.
    names = F.transform(F.split(text_col, _SENTENCE_END), name)
    if divided:
        joined = F.concat(F.lit("|"), F.array_join(names, "||", ""), F.lit("|"))
        for whole, pieces in sorted(divided.items(), key=lambda item: -len(item[1])):
            joined = F.replace(joined, F.lit("|" + "||".join(pieces) + "|"), F.lit(f"|{whole}|"))
        names = F.split(joined, r"\|+")
    named = docs.select(
        F.col(id_col).alias("id"), F.filter(names, lambda n: n.isin(list(sentences))).alias("names")
    ).where(F.size("names") > 0)

    ordered = F.array(*[
        F.struct(F.lit(license_).alias("license"), F.lit("|" + "||".join(run) + "|").alias("run")) for license_, run in rules
    ])
    start = F.struct(
        F.concat(F.lit("|"), F.array_join("names", "||"), F.lit("|")).alias("left"),
        F.array().cast("array<string>").alias("found"),
    )

    def apply(state: Column, rule: Column) -> Column:
        return F.struct(
            F.replace(state["left"], rule["run"], F.lit(" ")).alias("left"),
            F.when(F.contains(state["left"], rule["run"]), F.array_append(state["found"], rule["license"]))
            .otherwise(state["found"]).alias("found"),
        )

    found = F.aggregate(ordered, start, apply, lambda state: F.array_distinct(state["found"]))
    return named.select(F.col("id").alias(id_col), found.alias("licenses"), F.col("names").alias("sentences"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences found in the documents."""
    return find_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
