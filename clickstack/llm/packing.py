"""Pack tokenised documents into training sequences of a fixed length.

Documents become token ids; only those longer than a sequence are cut. The
pieces are then packed by best-fit decreasing in many independent groups.
Dual-feasible functions give a lower bound for each group, which certifies a
group that needs no more sequences than its bound. Groups with a gap give up
the pieces of their unfilled sequences; these are mixed with those of other
groups and packed again.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstack.llm.staging import staged
from clickstack.llm.text import text_blocks
from clickstack.llm.word_ids import SpacedIds
from clickstack.tables import load

#: Token id that ends every document.
END_ID = 0
#: Pieces packed together in one task.
GROUP_PIECES = 20_000
#: Times that groups exchange pieces at most.
ROUNDS = 3


@lru_cache(maxsize=1)
def _word_ids(path: str) -> SpacedIds:
    return SpacedIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut each document's token ids into pieces of at most ``length``.

    ``tokenizer`` is the path of a tokenizer file whose pre-tokenizer splits at
    white space; every worker must be able to read it. A document is its ids
    followed by ``END_ID``; a null or empty text is that one id. Returns the
    document's id, ``piece`` (from 0), ``start`` (ids before it), ``length``
    and ``ids`` (little-endian 32-bit integers).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = _word_ids(tokenizer), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for row, offsets, data in text_blocks(batch.column(1)):
                texts = known.words(offsets, data)
                known.learn(set().union(*texts))
                out: list[tuple] = []
                for key, words in zip(keys[row:], texts, strict=False):
                    ids = b"".join(map(known.__getitem__, words)) + end
                    out += [(key, k, k * length, min(length, len(ids) // 4 - k * length), ids[4 * k * length : 4 * (k + 1) * length]) for k in range(-(-len(ids) // 4 // length))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*out, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                    ["id", "piece", "start", "length", "ids"],
                )

    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary"))
    return rows.mapInArrow(cut, "id long, piece int, start long, length long, ids binary").withColumnRenamed("id", id_column)


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every length, placing long ones first where they leave the least room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]  # by free room
    rooms = made = 0  # bit r of rooms: a bin with r free places exists
    for k in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[k])
        if fitting := rooms >> need:
            room = need + (fitting & -fitting).bit_length() - 1
            into = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, into, made = size, made, made + 1
        bins[k], offsets[k] = into, size - room
        if left := room - need:
            open_bins[left].append(into)
            rooms |= 1 << left
    return bins, offsets


def fewest_bins(lengths: np.ndarray, size: int) -> int:
    """A proven lower bound for the bins that hold ``lengths``.

    For each e up to half a bin, lengths over ``size - e`` count as a whole bin
    and those under e as nothing; such a function never makes a full bin count
    for more than one bin.
    """
    counts = np.bincount(lengths, minlength=size + 1)[: size + 1]
    upto = np.cumsum(counts * np.arange(size + 1))
    many = np.cumsum(counts)
    e = np.arange(0, size // 2 + 1)
    whole = (many[-1] - many[size - e]) * size
    middle = upto[size - e] - np.where(e > 0, upto[np.maximum(e - 1, 0)], 0)
    return int(-(-(whole + middle).max() // size))


def _filler(size: int, step: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["size"].to_numpy(np.int64)
        bins, offsets = best_fit_decreasing(lengths, size)
        used = np.bincount(bins, weights=lengths)
        certified = last or len(used) == fewest_bins(lengths, size)
        base = (step << 56) + (int(rows["part"].iloc[0]) << 24)
        return rows[["row", "size"]].assign(sequence_id=base + bins, offset=offsets, final=certified | (used[bins] == size))

    return fill


def pack(pieces: DataFrame, size: int = 2048, length_column: str = "length") -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in a sequence of ``size`` tokens.

    Pieces must be 1 to ``size`` long; all their columns are kept. Sequences
    are filled without gaps from offset 0, and pieces of one sequence never
    overlap. An empty table gives an empty result. Columns that have these two
    names already are replaced.
    """
    columns = pieces.drop("sequence_id", "offset").columns
    rest = staged(pieces.select(F.struct(*columns).alias("row"), F.col(length_column).cast("long").alias("size"), F.rand(7).alias("mix")), "pieces")
    spark, parts = rest.sparkSession, []
    schema = rest.select("row", "size").schema.add("sequence_id", "long").add("offset", "long").add("final", "boolean")
    for step in range(ROUNDS + 1):
        groups = max(1, -(-rest.count() // GROUP_PIECES))
        last = step == ROUNDS or groups == 1
        packed = staged(rest.withColumn("part", F.floor(F.col("mix") * groups).cast("int")).groupBy("part").applyInPandas(_filler(size, step, last), schema), "packed")
        parts.append(packed.where("final"))
        rest = packed.where("NOT final").select("row", "size", F.rand(11 + step).alias("mix"))
        if last or rest.isEmpty():
            break
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*[F.col("row")[c].alias(c) for c in columns], "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    return pack_documents(load(spark, tables, "documents"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = 2048) -> DataFrame:
    """Pack documents and report for each piece where it lies and the CRC-32 of its ids.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that
    ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, tokenizer, size)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), size)
