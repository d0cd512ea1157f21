"""Audit how far the sources of one language depart from each other.

Each language keeps the terms that enough of its documents hold. A minimal
acyclic transducer of these terms gives every one its place in their order, and
all texts are run through it to count the terms by source. The counts, smoothed
so that no term is impossible, become shares in billionths, and the divergence
of one source from another is the sum of (p - q)^2 / q over all kept terms.
All sums are of integers, so the figures don't depend on the order of work.
"""

from __future__ import annotations

import io
import re
import uuid
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstack.llm.staging import staged
from clickstack.llm.token_files import storage
from clickstack.llm.transducer import Transducer
from clickstack.session import scratch_path
from clickstack.tables import load

#: Terms of one transducer at most; a larger vocabulary has several, each with its range of terms.
BLOCK_TERMS = 1 << 17
#: Transducers that a Python worker holds, the last ones used.
HELD_BLOCKS = 64
#: Distinct terms that a task counts before it hands them on.
COUNTED_TERMS = 600_000
#: Kept terms compared in one task.
COMPARED_TERMS = 1 << 13
#: Sources of a language compared in one task at most, twice over.
COMPARED_SOURCES = 200

_TERMS = re.compile(rb"[a-z\x80-\xff]+")


def _terms(text: pa.Scalar) -> list[bytes]:
    """Runs of the letters A to Z, lower-cased, and of characters beyond ASCII."""
    return _TERMS.findall((text.as_py() or b"").lower())


def _rows(docs: DataFrame, lang: str, source: str, text: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"), F.col(text).cast("binary").alias("text"))


def kept_terms(rows: DataFrame, least: int) -> DataFrame:
    """Terms of each ``lang`` that at least ``least`` of its rows hold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[str, Counter] = defaultdict(Counter)

        def tables() -> Iterator[pa.RecordBatch]:
            for lang, terms in counts.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(terms), pa.string()), pa.array(terms.keys(), pa.binary()), pa.array(terms.values(), pa.int64())], ["lang", "term", "n"])
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                counts[lang].update(set(_terms(text)))
            if sum(map(len, counts.values())) > COUNTED_TERMS:
                yield from tables()
        yield from tables()

    found = rows.select("lang", "text").mapInArrow(count, "lang string, term binary, n long")
    return found.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("lang", "term")


def write_vocabulary(terms: DataFrame, folder: str) -> list[tuple[str, bytes, int, int, str]]:
    """Build transducers of each language's distinct terms and write them below ``folder``.

    Returns for every transducer, in order: language, first term, number of the
    language's terms before it, its own number of terms, and its file.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = storage(folder)
        files.create_dir(top, recursive=True)
        pairs = ((lang, term) for batch in batches for lang, term in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        for lang, group in groupby(pairs, itemgetter(0)):
            while block := [term for _, term in islice(group, BLOCK_TERMS)]:
                made, held, name = Transducer.build(block), io.BytesIO(), f"{top}/{uuid.uuid4().hex}.npz"
                np.savez(held, arcs=made.arcs, targets=made.targets, skipped=made.skipped, final=made.final, root=made.root)
                with files.open_output_stream(name) as out:
                    out.write(held.getvalue())
                yield pa.RecordBatch.from_pylist([{"lang": lang, "first": block[0], "terms": len(block), "file": name.rpartition("/")[2]}])

    ordered = terms.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
    blocks = staged(ordered.mapInArrow(build, "lang string, first binary, terms long, file string"), "vocabulary").collect()  # one row per transducer
    table, before = [], Counter()
    for lang, first, size, file in sorted((b["lang"], bytes(b["first"]), b["terms"], b["file"]) for b in blocks):
        table.append((lang, first, before[lang], size, file))
        before[lang] += size
    return table


@lru_cache(maxsize=HELD_BLOCKS)
def _transducer(folder: str, file: str) -> Transducer:
    files, top = storage(folder)
    with files.open_input_file(f"{top}/{file}") as held:
        stored = np.load(io.BytesIO(held.read()))
        return Transducer(stored["arcs"], stored["targets"], stored["skipped"], stored["final"], int(stored["root"]))


def term_counts(rows: DataFrame, folder: str, vocabulary: list[tuple[str, bytes, int, int, str]]) -> DataFrame:
    """Run all texts through the transducers: occurrences ``n`` per ``lang``, ``source`` and the term's ``place``."""
    blocks = {lang: list(group) for lang, group in groupby(vocabulary, itemgetter(0))}

    def places(lang: str, terms: list[bytes]) -> np.ndarray:
        found, of_lang = np.full(len(terms), -1, np.int64), blocks.get(lang, [])
        cuts = [*(bisect_left(terms, first) for _, first, *_ in of_lang), len(terms)]
        for (_, _, before, _, file), a, b in zip(of_lang, cuts[:-1], cuts[1:], strict=True):
            at = _transducer(folder, file).places(terms[a:b])
            found[a:b] = np.where(at >= 0, at + before, -1)
        return found

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[str, defaultdict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))

        def tables() -> Iterator[pa.RecordBatch]:
            for lang, sources in counts.items():
                every = sorted(set().union(*sources.values()))
                place = dict(zip(every, places(lang, every).tolist(), strict=True))
                for source, terms in sources.items():
                    at, n = np.array([place[t] for t in terms], np.int64), np.array(list(terms.values()), np.int64)
                    at, n = at[at >= 0], n[at >= 0]
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array([source] * len(at), pa.string()), pa.array(at), pa.array(n)], ["lang", "source", "place", "n"])
            counts.clear()

        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                counts[lang][source].update(_terms(text))
            if sum(len(terms) for sources in counts.values() for terms in sources.values()) > COUNTED_TERMS:
                yield from tables()
        yield from tables()

    found = rows.mapInArrow(count, "lang string, source string, place long, n long")
    return found.groupBy("lang", "source", "place").agg(F.sum("n").alias("n"))


def _share(n: str, total: str) -> F.Column:
    """A smoothed share in billionths, from 1 up; exact for counts of any size."""
    return F.expr(f"1 + CAST(1000000000 AS DECIMAL(10, 0)) * CAST({n} + 1 AS DECIMAL(20, 0)) div ({total} + size)")


def _departures(rows: pd.DataFrame) -> pd.DataFrame:
    """Divergence between all sources in two blocks of them, over some of their language's terms."""
    marks = rows[rows["place"].isna()]
    names, none = marks["source"].to_numpy(object), marks["none"].to_numpy(np.int64)
    first = int(rows["part"].iloc[0]) * COMPARED_TERMS
    terms = max(0, min(COMPARED_TERMS, int(rows["size"].iloc[0]) - first))
    shares = np.repeat(none[:, None], terms, axis=1)
    counted = rows[rows["place"].notna()]
    at = {name: k for k, name in enumerate(names)}
    shares[counted["source"].map(at).to_numpy(np.int64), counted["place"].to_numpy(np.int64) - first] = counted["share"].to_numpy(np.int64)
    block, across = marks["block"].to_numpy(), rows["i"].iloc[0] != rows["j"].iloc[0]
    out = []
    for k, p in enumerate(shares):
        others = np.flatnonzero(block != block[k] if across else np.arange(len(names)) != k)
        q = shares[others]
        out.append(pd.DataFrame({"source": pd.Series([names[k]] * len(others), dtype=object), "item": pd.Series(names[others], dtype=object), "value": ((p - q) * (p - q) // q).sum(axis=1)}))
    return pd.concat(out).assign(lang=rows["lang"].iloc[0])[["lang", "source", "item", "value"]]


def source_divergence(docs: DataFrame, least_documents: int = 3, top_terms: int = 200, lang_column: str = "lang", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Rank for each source of a language the other sources by divergence, and the terms it uses most above the language.

    Rows of part ``pair`` name another source in ``item`` and how far the
    source departs from it in ``value``; those of part ``term`` name a term
    whose share is higher than in the whole language, and its contribution.
    ``rank`` counts from 1 by falling value, then by item. Nulls count as empty
    texts. A source without kept terms still has its pairs; a language of one
    source has none.
    """
    docs = _rows(docs, lang_column, source_column, text_column)
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "transducers")
    vocabulary = write_vocabulary(staged(kept_terms(docs, least_documents), "kept-terms"), folder)
    sizes = Counter()
    for lang, _, _, terms, _ in vocabulary:
        sizes[lang] += terms
    size = spark.createDataFrame(list(sizes.items()), "lang string, size long")  # one row per language

    counts = staged(term_counts(docs, folder, vocabulary), "term-counts")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(size, "lang", "left").fillna(0, ["total", "size"])
    groups = staged(groups, "source-totals")

    # Sources are compared over ranges of terms, and in blocks where a language has very many.
    blocks = groups.groupBy("lang").agg(F.ceil(F.count("*") / COMPARED_SOURCES).cast("int").alias("blocks"))
    met = groups.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("source"), "blocks").cast("int")).withColumn("with", F.explode(F.expr("sequence(0, blocks - 1)")))
    met = met.select("lang", "source", "total", "size", "block", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"))
    marks = met.where("size > 0").withColumn("none", _share("0", "total")).withColumn("part", F.explode(F.expr(f"sequence(0, (size - 1) div {COMPARED_TERMS})")))
    shared = counts.join(met, ["lang", "source"]).withColumn("share", _share("n", "total")).withColumn("part", F.expr(f"place div {COMPARED_TERMS}"))
    columns = ["lang", "part", "i", "j", "source", "block", "size", "place", "share", "none"]
    rows = marks.withColumns({"place": F.lit(None).cast("long"), "share": F.lit(None).cast("long")}).select(columns)
    rows = rows.unionByName(shared.withColumn("none", F.lit(None).cast("long")).select(columns))
    departed = rows.groupBy("lang", "part", "i", "j").applyInPandas(_departures, "lang string, source string, item string, value long")
    wordless = groups.where("size = 0").select("lang", "source")
    same = wordless.join(wordless.withColumnRenamed("source", "item"), "lang").where("source <> item").withColumn("value", F.lit(0).cast("long"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = departed.unionByName(same).groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("rank", F.row_number().over(order))

    overall = counts.groupBy("lang", "place").agg(F.sum("n").alias("lang_n"))
    whole = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    used = counts.join(overall, ["lang", "place"]).join(groups, ["lang", "source"]).join(whole, "lang")
    used = used.select("lang", "source", "place", _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q")).where("p > q")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "place")
    top = used.withColumn("value", F.expr("(p - q) * (p - q) div q")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    terms = _spelled(top.select("lang", "source", "place", "value", "rank"), folder, vocabulary)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(terms.withColumn("part", F.lit("term")).select(columns))


def _spelled(rows: DataFrame, folder: str, vocabulary: list[tuple[str, bytes, int, int, str]]) -> DataFrame:
    """Replace each ``place`` by its term, as ``item``."""
    blocks = {lang: list(group) for lang, group in groupby(vocabulary, itemgetter(0))}

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = []
            for lang, place in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                _, _, before, _, file = blocks[lang][bisect_left(blocks[lang], place + 1, key=itemgetter(2)) - 1]
                items.append(_transducer(folder, file).term(place - before).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(items, pa.string())], [*batch.schema.names, "item"])

    return rows.mapInArrow(spell, "lang string, source string, place long, value long, rank int, item string")


def document_source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of all documents depart from each other, language by language."""
    return source_divergence(load(spark, tables, "documents"))
