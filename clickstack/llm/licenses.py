"""Find licences in texts by their sentences.

Every sentence is normalised and looked up among known licence sentences. The
identifiers of those found, in the order of the text, are matched against
ordered rules: a rule that matches names a licence and uses its identifiers
up, so that longer licences go before those that they contain.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstack.tables import load

#: Licence sentences by identifier, as the licences and the usual notices have them.
SENTENCES = {
    "apache-2-named": "Licensed under the Apache License, Version 2.0",
    "apache-2-grant": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-obtain": "You may obtain a copy of the License at",
    "apache-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    "apache-see": "See the License for the specific language governing permissions and limitations under the License",
    "mit-named": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT',
    "mit-liability": "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-author": "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission",
    "gpl-3-named": "This work is licensed under the GNU General Public License, version 3",
    "gpl-3-only": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, version 3",
    "gpl-3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-2-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    "gpl-2-only-of": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; version 2 of the License",
    "gpl-2-licensed": "This software is licensed under the terms of the GNU General Public License version 2, as published by the Free Software Foundation, and may be copied, distributed, and modified under those terms",
    "gpl-2-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "lgpl-2-later": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl-3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl-3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "cc0-dedicated": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "unlicense-free": "This is free and unencumbered software released into the public domain",
    "mpl-2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-named": "Licensed under CC BY 4.0",
    "cc-by-sa-named": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-named": "Licensed under CC BY-NC 4.0",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nc-work": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
}

#: Licences and the sentences that stand for them, tried in this order.
RULES = [
    ("Apache-2.0", ["apache-2-grant", "apache-comply", "apache-obtain", "apache-as-is", "apache-see"]),
    ("Apache-2.0", ["apache-2-grant", "apache-comply"]),
    ("Apache-2.0", ["apache-2-grant"]),
    ("Apache-2.0", ["apache-2-named"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-as-is", "mit-liability"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-named"]),
    ("MIT", ["mit-licensed"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-author"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-3.0-or-later", ["gpl-3-later"]),
    ("GPL-3.0-only", ["gpl-3-only"]),
    ("GPL-3.0-only", ["gpl-3-named"]),
    ("GPL-2.0-or-later", ["gpl-2-later"]),
    ("GPL-2.0-only", ["gpl-2-only"]),
    ("GPL-2.0-only", ["gpl-2-only-of"]),
    ("GPL-2.0-only", ["gpl-2-licensed"]),
    ("LGPL-2.1-or-later", ["lgpl-2-later"]),
    ("LGPL-3.0-or-later", ["lgpl-3-later"]),
    ("AGPL-3.0-or-later", ["agpl-3-later"]),
    ("CC0-1.0", ["cc0-dedicated"]),
    ("Unlicense", ["unlicense-free"]),
    ("MPL-2.0", ["mpl-2-terms"]),
    ("CC-BY-4.0", ["cc-by-named"]),
    ("CC-BY-4.0", ["cc-by-work"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-named"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-work"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-named"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-work"]),
]

#: Every known sentence has one of these; texts without them aren't taken apart.
CUES = "(?i)licen[sc]e|copyright|permission|warrant|redistribut|public domain"
#: A line that goes on in the next one, with the comment marks between them.
WRAPPED = (
    r"(?<![.;:!?\s])[ \t]*\r?\n[\s*#/;-]*(?=[a-z(\"])"
    r"|(?<=,|\b(?:of|the|or|and|to|by|under|GNU|General|Public|Lesser|Affero|Free|Free Software|Mozilla|Apache))[ \t]*\r?\n[ \t*#/;-]*(?=[A-Z])"
    r"|(?<=[Vv]ersion)[ \t]*\r?\n[ \t*#/;-]*(?=[0-9])"
    r"|(?<=[A-Z]{2})[ \t]*\r?\n[ \t*#/;-]*(?=[A-Z]{2})"
)
#: Where sentences end: at a line's end or after a closing mark and a space.
SENTENCE_END = r"\r?\n|(?<=[.;:!?])\s+"

#: Up to here, a normalised sentence names the owner of a work, who may be anyone.
OWNER = r"^.*\bnor the names of (?:its|the|any) contributors "

#: One SPDX identifier, and a line that names licences by an expression of them.
SPDX_NAME = r"[A-Za-z0-9](?:[\w.:-]*[A-Za-z0-9])?\+?"
SPDX = rf"SPDX-License-Identifier:[ \t]*([( \t]*{SPDX_NAME}[) \t]*(?:(?:AND|OR|WITH)[( \t]+{SPDX_NAME}[) \t]*)*)"
#: An exception to the licence before it.
SPDX_EXCEPTION = rf"\bWITH[( \t]+{SPDX_NAME}"


def sentence_parts() -> tuple[dict[str, str], dict[str, list[str]]]:
    """Known sentences cut where texts are: each part's identifier, and the identifiers that make up each sentence.

    Parts without a cue are left out, as they are in texts.
    """
    parts: dict[str, str] = {}
    made = {}
    for name, sentence in SENTENCES.items():
        cut = [part for part in re.split(SENTENCE_END, sentence) if re.search(CUES, part)]
        made[name] = [parts.setdefault(part, name if len(cut) == 1 else f"{name}-{n}") for n, part in enumerate(cut, 1)]
    return parts, made


def normalised(sentence: Column) -> Column:
    """Lower-case letters and digits with single spaces between them, and any owner's name left out."""
    return F.regexp_replace(F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " ")), OWNER, "nor the names of its contributors ")


def spdx_names(text: Column) -> Column:
    """Licences of the SPDX expressions in ``text``; an expression ends at the first word that can't belong to it."""
    expressions = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPDX), 1)
    words = F.flatten(F.transform(expressions, lambda x: F.split(F.regexp_replace(x, SPDX_EXCEPTION, ""), r"[\s()]+")))
    return F.filter(words, lambda x: ~x.isin("", "AND", "OR", "NONE", "NOASSERTION"))


def sentence_ids(text: Column, known: DataFrame) -> Column:
    """Identifiers of the licence sentences in ``text``, in order."""
    lookup = F.create_map(*[F.lit(x) for row in known.collect() for x in row])
    sentences = F.split(F.regexp_replace(text, WRAPPED, " "), SENTENCE_END)
    likely = F.filter(sentences, lambda s: s.rlike(CUES))
    found = F.filter(F.transform(likely, lambda s: F.try_element_at(lookup, normalised(s))), lambda s: s.isNotNull())
    return F.when(text.rlike(CUES), found).otherwise(F.array().cast("array<string>"))


def matched_licenses(ids: Column) -> Column:
    """Licences whose rules match the identifiers, each once, in the order of the rules."""
    made = sentence_parts()[1]
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{part}>" for s in ids for part in made[s])).alias("run")) for name, ids in RULES])
    runs = F.array_join(F.transform(ids, lambda s: F.concat(F.lit("<"), s, F.lit(">"))), "")
    start = F.struct(runs.alias("left"), F.array().cast("array<string>").alias("names"))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.contains(state["left"], rule["run"])
        return F.struct(
            F.when(hit, F.replace(state["left"], rule["run"], F.lit("|"))).otherwise(state["left"]).alias("left"),
            F.when(hit, F.concat(state["names"], F.array(rule["name"]))).otherwise(state["names"]).alias("names"),
        )

    return F.when(F.size(ids) > 0, F.array_distinct(F.aggregate(rules, start, apply)["names"])).otherwise(F.array().cast("array<string>"))


def scan_licenses(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``license_sentences`` and ``licenses`` to every row; all other columns are kept.

    A text without licence sentences, or a null text, gets empty lists, and so
    does one whose sentences match no rule get an empty list of licences.
    Licences named in SPDX lines follow those found by sentences. Columns that
    have these two names already are replaced.
    """
    table = docs.sparkSession.createDataFrame(list(sentence_parts()[0].items()), "sentence string, id string")
    known = table.select(normalised(F.col("sentence")), "id")
    ids = F.coalesce(sentence_ids(F.col(text_column), known), F.array().cast("array<string>"))
    found = F.array_distinct(F.concat(matched_licenses(F.col("license_sentences")), F.col("licenses")))
    return docs.withColumns({"license_sentences": ids, "licenses": spdx_names(F.col(text_column))}).withColumn("licenses", found)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return scan_licenses(load(spark, tables, "documents").select("doc_id", "text")).select("doc_id", "licenses", "license_sentences")
