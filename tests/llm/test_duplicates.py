"""Duplicate removal, search and licence scans, each against brute force on made-up texts."""

import math
import random
import weakref
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickstack.llm import boilerplate, embeddings, jaccard, licenses, staging
from clickstack.llm.staging import connected_components


def sentence(draw, n):
    return [draw.choice("abcdefgh") + str(draw.randint(0, 400)) for _ in range(n)]


def edited(draw, words, share):
    return [w if draw.random() > share else "new" + str(draw.randint(0, 9999)) for w in words]


def reach(ids, linked):
    low = dict(zip(ids, ids, strict=True))
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    low[a] = low[b] = min(low[a], low[b])
    return low


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_duplicate_groups(spark, words, percent):
    draw = random.Random(percent)
    texts = {}
    for group in range(8):
        base = sentence(draw, draw.choice([1, 4, 60, 120]))
        for _ in range(7):
            texts[len(texts)] = " ".join(edited(draw, base, draw.choice([0, 0.01, 0.03])))
    texts |= {100: None, 101: "", 102: " \t", 103: texts[0].upper(), 104: "lone", 105: "LONE"}
    sets = {k: (t or "").lower().split() for k, t in texts.items()}
    sets = {k: {tuple(w[i : i + words]) for i in range(max(len(w) - words + 1, 1))} if w else set() for k, w in sets.items()}
    want = reach(list(texts), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    docs = spark.createDataFrame([*texts.items(), (None, "lone")], "doc_id long, text string").withColumn("component_id", F.lit("x"))
    rows = jaccard.near_duplicates(docs, words=words, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {k: (len(sets[k]), want[k]) for k in texts} | {None: (1, None)}
    kept = jaccard.one_per_group(docs.where("doc_id IS NOT NULL"), words, percent)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(k for k in texts if want[k] == k)
    assert jaccard.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("frequent", [1, 4, 64])
def test_near_duplicates_of_common_phrases(spark, monkeypatch, frequent):
    monkeypatch.setattr(jaccard, "FREQUENT", frequent)
    monkeypatch.setattr(jaccard, "BUCKETS", 16)
    draw = random.Random(frequent)
    phrases = [sentence(draw, 12) for _ in range(6)]
    texts = {}
    for _ in range(20):
        base = sum(draw.sample(phrases, draw.randint(1, 4)), []) + sentence(draw, draw.choice([0, 3, 12]))
        for _ in range(3):
            texts[len(texts)] = " ".join(edited(draw, base, draw.choice([0, 0.02, 0.05])))
    sets = {k: {tuple(w[i : i + 3]) for i in range(len(w) - 2)} for k, w in ((k, t.split()) for k, t in texts.items())}
    want = reach(list(texts), lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    rows = jaccard.near_duplicates(spark.createDataFrame([*texts.items()], "doc_id long, text string"), words=3, percent=80).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == want


def test_shared_shingles_make_no_row_for_each_pair(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "FREQUENT", 20)
    copies = [(k, 100, 2, 7, 0, 300) for k in range(300)] + [(1000 + k, 100, 2, 7, 1000 + k, 1) for k in range(10)]
    strangers = [(2000 + k, 100, 2, 8, 2000 + k, 1) for k in range(300)]
    placed = spark.createDataFrame(copies + strangers, "id long, n long, m int, shingle long, family long, members long")
    met = jaccard._visits(jaccard._shared_by_families(placed), 80).groupBy("family").count().collect()
    assert sum(r["count"] for r in met) == 10 + 45 and {r["family"]: r["count"] for r in met}[0] == 10


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 130)] + [(7, 7), (5, 4)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r["node"]: r["component_id"] for r in found} == {k: 0 for k in range(61)} | {k: 100 for k in range(100, 130)}
    assert len(found) == 91


def test_embedding_links(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_VECTORS", 40)
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 32)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(150, 16))
    vectors = np.concatenate((base, base[:60] + rng.normal(size=(60, 16)) * 0.12, base[:20], base[:30] * 3))
    unit = embeddings.unit(vectors)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    low = reach(range(len(vectors)), lambda a, b: linked[a, b])
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [float("inf")] * 16)]
    rows = spark.createDataFrame([*((k, v.tolist()) for k, v in enumerate(vectors)), *odd], "vec_id long, embedding array<double>")
    exact = math.sqrt(2 - 2 * 0.95)
    found = {r["vec_id"]: r[1:] for r in embeddings.link_vectors(rows, reach=exact).collect()}
    assert found == {k: (int(linked[k].sum()), low[k], low[k] == k) for k in low} | {k: (0, k, True) for k, _ in odd}
    usual = embeddings.link_vectors(rows).agg(F.sum("n_links")).first()[0]
    assert usual == linked.sum()
    assert embeddings.link_vectors(rows.limit(0)).count() == 0


def test_boilerplate_lines(spark):
    rows = [(k, f"menu\nown line {k}\n\nmenu \nend", "a") for k in range(40)] + [(100 + k, f"menu\nother {k}", "b") for k in range(5)]
    rows += [(200 + k, "the same page", "a") for k in range(30)] + [(300, None, "a"), (301, "menu", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string").withColumn("lines", F.lit(1))
    found = {r["doc_id"]: (r["text"], r["lines_dropped"]) for r in boilerplate.drop_boilerplate(docs, "site").collect()}
    assert found[3] == ("own line 3\n", 3) and found[101] == ("other 1", 1)
    assert found[200] == ("the same page", 0) and found[300] == (None, 0) and found[301] == ("menu", 0)
    assert len(found) == len(rows)


def test_boilerplate_agrees_with_counting(spark):
    draw = random.Random(12)
    sites = {"tiny": 4, "small": 12, "large": 300}
    rows = []
    for site, pages in sites.items():
        for _ in range(pages):
            lines = [f"line {n}" for n in range(30) if draw.random() < (n + 1) / 40] + [f"own {draw.random()}"]
            rows.append((len(rows), "\n".join(lines), site))
    want = {}
    for site, pages in sites.items():
        texts = {text for _, text, name in rows if name == site}
        on = Counter(line for text in texts for line in set(text.split("\n")))
        gone = {line for line, n in on.items() if n > 0.02 * len(texts) and n >= min(10, max(3, 0.6 * len(texts)))}
        want |= {k: "\n".join(line for line in text.split("\n") if line not in gone) for k, text, name in rows if name == site}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r["doc_id"]: r["text"] for r in boilerplate.drop_boilerplate(docs).collect()} == want
    assert boilerplate.drop_boilerplate(docs.limit(0)).isEmpty()


def test_texts_reach_workers_a_few_megabytes_at_a_time(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("text "), 2000).alias("text"))
    sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long")
    found = [r["size"] for r in staging.staged(sizes, "sizes").collect()]
    assert sum(found) >= 30_000_000 and max(found) < 10_000_000
    assert spark.conf.get(name) == before


def test_licenses(spark):
    notice = licenses.SENTENCES
    bsd = ". ".join(notice[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    rows = [
        ("Some words.\nReleased under the MIT License.", ["MIT"]),
        ("/*\n * Licensed under the Apache License, Version 2.0 (the \"License\");\n * you may not use this file except in\n * compliance with the License.\n */", ["Apache-2.0"]),
        (bsd + ".", ["BSD-2-Clause"]),
        (bsd + ". " + notice["bsd-names"] + ".", ["BSD-3-Clause"]),
        ("A word about the MIT License, no more.", []),
        ("Licensed under CC BY-NC 4.0.\nReleased under the MIT License.\nReleased under the MIT License.", ["MIT", "CC-BY-NC-4.0"]),
        ("", []),
        (None, []),
    ]
    docs = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(rows)], "doc_id long, text string")
    found = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(docs).collect()}
    assert found == {k: names for k, (_, names) in enumerate(rows)}
    cue = spark.createDataFrame(list(notice.items()), "id string, sentence string").where(~F.col("sentence").rlike(licenses.CUES))
    assert cue.count() == 0


def test_usual_notices_with_their_line_breaks(spark):
    gnu = "    This {} is free software{} you can redistribute it and/or modify\n    it under the terms of the GNU {}General Public License as published by\n    the Free Software Foundation{} either version {} of the License, or\n    (at your option) any later version.\n"
    rows = {
        "GPL-3.0-or-later": gnu.format("program", ":", "", ",", "3"),
        "GPL-2.0-or-later": gnu.format("program", ";", "", ";", "2"),
        "LGPL-2.1-or-later": gnu.format("library", ";", "Lesser ", ";", "2.1"),
        "AGPL-3.0-or-later": gnu.format("program", ":", "Affero ", ",", "3"),
        "GPL-3.0-only": "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, version 3.\n",
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */",
        "Unlicense": "This is free and unencumbered software released into the public domain.\n",
        "BSD-2-Clause": "// SPDX-License-Identifier: BSD-2-Clause\nint x;",
    }
    docs = spark.createDataFrame(list(rows.items()), "name string, text string")
    assert {r["name"]: r["licenses"] for r in licenses.scan_licenses(docs).collect()} == {name: [name] for name in rows}
    for name, parts in licenses.RULES:
        text = ". ".join(licenses.SENTENCES[p] for p in parts) + "."
        rows[text] = name
    docs = spark.createDataFrame([(name, text) for text, name in list(rows.items())[8:]], "name string, text string")
    assert all(r["licenses"] == [r["name"]] for r in licenses.scan_licenses(docs).collect())


def test_licences_of_named_owners_and_expressions(spark):
    notice = licenses.SENTENCES
    # Notices and owners made up for this test, in the usual wording.
    bsd = "\n".join(f"{k}. {notice[name]}." for k, name in enumerate(("bsd-source", "bsd-binary"), 1))
    bsd = notice["bsd-grant"] + ":\n" + bsd + "\n3. "
    gpl = " * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License {}\n"
    rows = [
        (bsd + "Neither the name of Example Inc. nor the names of its\n   contributors may be used to endorse or promote products derived from\n   this software without specific prior written permission.", ["BSD-3-Clause"]),
        (bsd + "Neither the name of the\n   University of Somewhere nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.", ["BSD-3-Clause"]),
        (bsd + "The name of the author may not be used to endorse or promote products\n   derived from this software without specific prior written permission.", ["BSD-3-Clause"]),
        (gpl.format("version 2 as\n * published by the Free Software Foundation."), ["GPL-2.0-only"]),
        (gpl.format("version\n * 2 as published by the Free Software Foundation."), ["GPL-2.0-only"]),
        (gpl.format("as published by\n * the Free Software Foundation; version 2 of the License."), ["GPL-2.0-only"]),
        ("SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note", ["GPL-2.0-only"]),
        ("SPDX-License-Identifier: MIT - see the file LICENSE", ["MIT"]),
        ("/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR (MIT AND BSD-3-Clause) */", ["GPL-2.0+", "MIT", "BSD-3-Clause"]),
        ("// SPDX-License-Identifier: Apache-2.0. See also\n// SPDX-License-Identifier: NONE", ["Apache-2.0"]),
        ("SPDX-License-Identifier:", []),
    ]
    docs = spark.createDataFrame([(k, text, "old") for k, (text, _) in enumerate(rows)], "doc_id long, text string, licenses string")
    found = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(docs).collect()}
    assert found == {k: names for k, (_, names) in enumerate(rows)}
    assert licenses.scan_licenses(docs.limit(0)).collect() == []


def test_boilerplate_replaces_a_column_of_its_name(spark):
    docs = spark.createDataFrame([("a", f"page {k}\nfooter", "old") for k in range(20)], "source string, text string, lines_dropped string")
    found = boilerplate.drop_boilerplate(docs)
    assert found.columns == ["source", "text", "lines_dropped"]
    assert sorted((r["text"], r["lines_dropped"]) for r in found.collect()) == sorted((f"page {k}", 1) for k in range(20))
    assert boilerplate.drop_boilerplate(docs.limit(0)).isEmpty()


def test_links_across_borders_in_few_dimensions(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_VECTORS", 40)
    angles = np.random.default_rng(1).uniform(0, 2 * np.pi, 200)
    vectors = np.stack((np.cos(angles), np.sin(angles)), axis=1)
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    want = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    assert {r["vec_id"]: r["n_links"] for r in embeddings.link_vectors(rows).collect()} == dict(enumerate(want.tolist()))
