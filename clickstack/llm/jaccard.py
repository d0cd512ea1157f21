"""Near-duplicate documents by the Jaccard similarity of their word shingles.

An exact similarity join with adaptive multi-match prefixes. Each document's
distinct shingles are put in one global order, rare ones first. Two similar
documents share at least m shingles among the first ``n - need + m`` of each,
so a document that looks further into its order (a longer prefix) may ask for
more shared shingles before a pair is worth verifying. Every document chooses
the m that makes its estimated work least.

Equal shingle sets are one class from the start. Classes that share many
shingles with the same earlier ones form families, which are compared in blocks
within tasks. A class that shares enough shingles with any larger family is
compared there too, so what becomes a row is a class and a family, and not each
pair of classes. Shingles of very many families are only looked at for classes
that have too few others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstack.llm.staging import connected_components, in_block_pairs, lowest_reached, small_batches, staged
from clickstack.llm.text import shingle_sets
from clickstack.tables import load

#: Shingles are counted in so many buckets; the counts only set their order.
BUCKETS = 1 << 16
#: A document asks for at most so many shared shingles before verification.
MOST_MATCHES = 8
#: Work of verifying one pair, in entries of a shingle's document list.
VERIFY_COST = 30.0
#: A class does without the shingles that more families have, if it asks for more matches than it has such shingles.
FREQUENT = 64
#: Documents of a family in a block.
BLOCK_DOCUMENTS = 512
#: Shingles counted at a time when a block is compared.
SHINGLE_COLUMNS = 4096


def _shingle_load(texts: DataFrame, words: int) -> np.ndarray:
    """Documents per bucket of shingles, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), words):
                np.add.at(total, (shingles % np.uint64(BUCKETS)).astype(np.int64), 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(total)], ["bucket", "n"])

    with small_batches(texts.sparkSession):
        rows = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    load_of = np.zeros(BUCKETS, np.int64)
    load_of[rows["bucket"]] = rows["n"]
    return load_of


def least_shared(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set of ``n`` shares at least with any similar set."""
    return -(-n * percent // 100)


def choose_matches(costs: np.ndarray, need: int) -> int:
    """How many shared shingles to ask for, given the list lengths of a document's shingles in order.

    Longer prefixes read more list entries; a pair must then appear in more of
    the lists, and at most entries / m documents can appear m times.
    """
    n = len(costs)
    matches = np.arange(1, min(MOST_MATCHES, need) + 1)
    entries = np.cumsum(costs)[n - need + matches - 1]
    return int(matches[np.argmin(entries + VERIFY_COST * entries / matches)])


def _prefixes(texts: DataFrame, words: int, percent: int, load_of: np.ndarray) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, the matches it asks for and its prefix."""
    background = float(np.median(load_of))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, others, asked, kept, lengths = [], [], [], [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                n = len(shingles)
                sizes.append(n)
                keys.append(int(shingles.sum().view(np.int64)) if n else 0)
                others.append(int((shingles * (shingles | np.uint64(1))).sum().view(np.int64)) if n else 0)
                if not n:
                    asked.append(0)
                    lengths.append(0)
                    continue
                shared = load_of[(shingles % np.uint64(BUCKETS)).astype(np.int64)]
                order = np.argsort(shared, kind="stable")
                need = least_shared(n, percent)
                m = choose_matches(np.maximum(shared[order] - background, 1.0), need)
                asked.append(m)
                lengths.append(n - need + m)
                kept.append(shingles[order[: n - need + m]])
            prefix = pa.ListArray.from_arrays(
                pa.array(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)),
                pa.array(np.concatenate(kept).view(np.int64) if kept else np.zeros(0, np.int64)),
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(others, pa.int64()), pa.array(asked, pa.int32()), prefix],
                ["id", "n", "key", "other", "m", "prefix"],
            )

    return texts.mapInArrow(prefixes, "id long, n long, key long, other long, m int, prefix array<long>")


def _similar(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs ``a, b`` whose whole shingle sets are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(shingle_sets(batch.column(2), words), shingle_sets(batch.column(3), words), strict=True):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * shared >= percent * (len(x) + len(y) - shared) > 0)
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(verify, "a long, b long")


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``left`` has in common with each set of ``right``."""
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    shared = np.zeros((len(left), len(right)), np.float32)
    sides = []
    for sets in (left, right):
        row, values = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
        at = np.searchsorted(common, values)
        held = at < len(common)
        held[held] = common[at[held]] == values[held]
        order = np.argsort(at[held], kind="stable")
        sides.append((row[held][order], at[held][order]))
    for k in range(0, len(common), SHINGLE_COLUMNS):
        width = min(SHINGLE_COLUMNS, len(common) - k)
        tables = []
        for sets, (row, at) in zip((left, right), sides, strict=True):
            part = slice(*np.searchsorted(at, (k, k + width)))
            table = np.zeros((len(sets), width), np.float32)
            table[row[part], at[part] - k] = 1
            tables.append(table)
        shared += tables[0] @ tables[1].T
    return shared


def _links_within(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect whatever is similar within each ``family`` of ids."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        i, j = int(rows["i"].iloc[0]), int(rows["j"].iloc[0])
        rows = rows.sort_values(["block", "id"])
        ids, sets = rows["id"].to_numpy(), list(shingle_sets(pa.array(rows["text"], pa.binary()), words))
        cut = int((rows["block"] == i).sum()) if i < j else 0
        left, right = (sets[:cut], sets[cut:]) if i < j else (sets, sets)
        if not left or not right:
            return pd.DataFrame({"a": [], "b": []})
        shared = shared_counts(left, right)
        union = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right]) - shared
        a, b = np.nonzero((100 * shared >= percent * union) & (shared > 0))
        low = lowest_reached(a, b + cut, ids)
        return pd.DataFrame({"a": low, "b": ids})[low != ids]

    pairs = in_block_pairs(members, "family", "id", BLOCK_DOCUMENTS).join(texts, "id")
    return pairs.groupBy("family", "i", "j").applyInPandas(compare, "a long, b long")


def _shared_by_families(placed: DataFrame) -> DataFrame:
    """Those shingles of classes that several families have, with the matches ``m`` to ask for among them.

    A class that asks for m matches and has fewer than m ``frequent`` shingles
    still has a match among the others with all that is similar, so it is only
    ``needy``, and looked up by frequent shingles, if it has m of them or more.
    """
    families = placed.select("shingle", "family").distinct().groupBy("shingle").agg(F.count("*").alias("families")).where("families > 1")
    placed = staged(placed.join(families.select("shingle", (F.col("families") > FREQUENT).alias("frequent")), "shingle"), "placed")
    held = placed.where("frequent").groupBy("id").agg(F.count("*").alias("held"))
    placed = placed.join(held, "id", "left").withColumn("held", F.coalesce("held", F.lit(0))).withColumn("needy", F.col("m") <= F.col("held"))
    return placed.withColumn("m", F.when(F.col("needy"), F.col("m")).otherwise(F.col("m") - F.col("held"))).drop("held")


def _visits(placed: DataFrame, percent: int) -> DataFrame:
    """A row for each shingle that a class, ``id``, has in common with a larger ``family`` of fitting sizes."""
    families = placed.groupBy("shingle", "family", "members").agg(
        F.min("n").alias("low"), F.max("n").alias("high"), F.min("m").alias("m"), F.max("needy").alias("needy")
    )
    fits = f"100 * y.high >= {percent} * x.n AND 100 * x.n >= {percent} * y.low"
    larger = "(x.members < y.members OR x.members = y.members AND x.family < y.family)"
    met = placed.alias("x").join(families.alias("y"), "shingle").where(f"{larger} AND {fits} AND (NOT x.frequent OR x.needy OR y.needy)")
    return met.selectExpr("x.id", "y.family", "y.members", "least(x.m, y.m) AS m")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id that it reaches over links, itself
    included. A document with fewer words has its whole sequence as its only
    shingle; one without words, or with a null text, has no shingle and no
    link. Rows that share an id are one document with the links of all of them.
    A null id has no component. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    rows = staged(_prefixes(texts, words, percent, _shingle_load(texts, words)), "prefixes")

    named = rows.where("id IS NOT NULL AND n > 0")
    classes = staged(named.groupBy("key", "other").agg(F.min("id").alias("id")), "classes")
    copies = named.select("key", "other", F.col("id").alias("copy")).join(classes, ["key", "other"]).where("copy <> id").select(F.col("id").alias("a"), F.col("copy").alias("b"))
    single = named.join(classes, ["key", "other", "id"], "left_semi").dropDuplicates(["key", "other"])

    postings = single.select("id", "n", "m", F.explode("prefix").alias("shingle"))
    first = postings.groupBy("shingle").agg(F.min(F.struct("id", "n", "m")).alias("first"), F.count("*").alias("lists")).where("lists > 1")
    postings = staged(postings.join(first.select("shingle", "first"), "shingle"), "postings")

    fits = f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)"
    enough = F.count("*") >= F.min("m")
    # Each class joins the family of the earlier one that shares most shingles with it.
    stars = (
        postings.where("id <> first.id").selectExpr("first.id AS a", "id AS b", "least(m, first.m) AS m", "struct(n) AS x", "struct(first.n AS n) AS y")
        .where(fits).groupBy("a", "b").agg(F.count("*").alias("shared"), enough.alias("enough")).where("enough")
        .groupBy("b").agg(F.max_by("a", F.struct("shared", -F.col("a"))).alias("a")).select("a", "b")
    )
    families = staged(connected_components(stars, "a", "b").select(F.col("node").alias("id"), F.col("component_id").alias("family")), "families")

    sizes = families.groupBy("family").agg(F.count("*").alias("members"))
    placed = postings.drop("first").join(families.join(sizes, "family"), "id", "left")
    met = staged(_visits(_shared_by_families(placed.withColumns({"family": F.coalesce("family", "id"), "members": F.coalesce("members", F.lit(1))})), percent)
                 .groupBy("id", "family", "members").agg((F.count("*") >= F.min("m")).alias("enough")).where("enough").drop("enough"), "met")
    apart = met.where("members = 1").select(F.col("id").alias("a"), F.col("family").alias("b"))
    compared_in = families.unionByName(met.where("members > 1").select("id", "family"))

    # Whole texts are dealt out once, to keep those that some comparison needs.
    needed = compared_in.select("id").unionByName(apart.select(F.explode(F.array("a", "b")).alias("id"))).distinct()
    compared = staged(texts.join(needed, "id", "left_semi"), "compared")
    links = _links_within(compared_in, compared, words, percent).unionByName(_similar(apart, compared, words, percent)).unionByName(copies)
    found = connected_components(links, "a", "b").select(F.col("node").alias("id"), "component_id")
    return rows.select("id", "n").join(found, "id", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Documents grouped by a similarity of 0.9 or more on three-word shingles."""
    return near_duplicates(load(spark, tables, "documents"), words=3, percent=90)


def one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near-duplicates, unchanged."""
    groups = near_duplicates(docs, words=words, percent=percent)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
