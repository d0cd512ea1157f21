"""Write documents as files of raw token ids, with an index that finds each by its key.

The folder holds, below the path you name:

* ``ids/*.ids``: the ids of many documents one after another, as little-endian
  unsigned integers of 16 bits, or 32 if the tokenizer has more than 65,536 ids,
  and beside each file ``*.ends``: how many ids of the file lie up to the end of
  each document, as little-endian 64-bit integers;
* ``shards``: a Parquet table that names these files, in the order of the keys,
  with the bytes per id (``width``);
* ``keys/*.npz`` and the Parquet table ``parts`` that names them: the index. A
  key's hash picks the part; there a minimal perfect hash gives the key a place
  of its own among exactly as many places as keys. The place holds a
  fingerprint, which tells unknown keys, and the shard and number of the document.

A lookup thus takes the same few steps however many documents there are. Files
get new names each time a task runs, and only those of finished tasks are named
in the two tables, so a lost executor leaves no harm behind.
"""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstack.llm.staging import staged
from clickstack.llm.text import mixed
from clickstack.llm.word_ids import ByteLevelIds
from clickstack.session import scratch_path
from clickstack.tables import load

#: Token id that ends every document.
END_ID = 0
#: Keys in one part of the index, on average.
PART_KEYS = 1 << 14
#: Ids are read and handed on in blocks of about this many bytes.
BLOCK_BYTES = 1 << 23
#: The key of a row without one.
NO_KEY = -(1 << 63)

_LEVEL_STEP = 0x9E3779B97F4A7C15


def storage(path: str) -> tuple[FileSystem, str]:
    """The file system of ``path`` and the path there; tasks write to shared storage through it."""
    scheme, colon, rest = path.partition(":")
    if colon and scheme == "file":
        path = "/" + rest.lstrip("/")
    return FileSystem.from_uri(path)


def _level_places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return mixed(keys ^ np.uint64((_LEVEL_STEP * (level + 1)) % (1 << 64))) % np.uint64(size)


def minimal_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Give distinct 64-bit keys places from 0, one each, in about four bits a key.

    Every level is a bit map of twice as many places as it has keys. Keys that
    fall on a place alone set its bit and stay; the others go on to the next level.
    """
    levels = []
    while len(keys):
        size = 8 * -(-len(keys) // 4)
        at = _level_places(keys, len(levels), size)
        alone = np.bincount(at.astype(np.int64), minlength=size) == 1
        levels.append(np.packbits(alone, bitorder="little"))
        keys = keys[~alone[at]]
    return levels


def hash_places(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The place of every key. Keys that the hash wasn't made for get any place, or -1."""
    places, left, before = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, bits in enumerate(levels):
        at = _level_places(keys[left], level, 8 * len(bits))
        byte, bit = (at >> np.uint64(3)).astype(np.int64), (at & np.uint64(7)).astype(np.uint8)
        set_bits = np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)))
        here = (bits[byte] >> bit) & 1 == 1
        lower = bits[byte] & ((np.uint8(1) << bit) - np.uint8(1))
        places[left[here]] = before + (set_bits[byte] + np.bitwise_count(lower))[here]
        left, before = left[~here], before + int(set_bits[-1])
    return places


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys + np.uint64(_LEVEL_STEP)) >> np.uint64(32)).astype("<u4")


def _hashed(keys: np.ndarray) -> np.ndarray:
    return mixed(keys.astype(np.int64).view(np.uint64))


@lru_cache(maxsize=1)
def _encoder(path: str) -> ByteLevelIds:
    return ByteLevelIds(path)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write every document's token ids, followed by ``END_ID``, in ascending order of the ids in ``id_column``.

    ``tokenizer`` is a byte-level BPE file that every worker can read, by
    default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    ``folder`` must be new and on shared storage. Keys are 64-bit integers; a
    null key counts as the smallest of them. Rows that share a key are all kept
    and found together. A null or empty text is the one id ``END_ID``. An empty
    table gives an empty set of files.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        files, top = storage(f"{folder}/ids")
        files.create_dir(top, recursive=True)
        encoder, end, number, ends = _encoder(tokenizer), np.array([END_ID], "<u4").tobytes(), 0, [np.zeros(0, "<i8")]
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        with files.open_output_stream(f"{top}/{name}.ids") as out:
            for batch in batches:
                lengths = []
                for ids in encoder.encode(batch.column(1)):
                    out.write(np.frombuffer(ids + end, "<u4").astype(f"<u{width}").tobytes())
                    lengths.append(len(ids) // 4 + 1)
                ends.append(np.array(lengths, "<i8"))
                rows = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * rows, pa.int32()), pa.array([name] * rows), pa.array([width] * rows, pa.int32()), pa.array(range(number, number + rows), pa.int64()), batch.column(0), pa.array(lengths, pa.int64())],
                    ["shard", "file", "width", "number", "key", "length"],
                )
                number += rows
        with files.open_output_stream(f"{top}/{name}.ends") as out:
            out.write(np.cumsum(np.concatenate(ends), dtype="<i8").tobytes())

    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text_column).cast("binary").alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    written = staged(ordered.mapInArrow(write, "shard int, file string, width int, number long, key long, length long"), "token-documents")

    shards = written.groupBy("shard", "file", "width").agg(F.min("key").alias("first_key"), F.count("*").alias("documents"), F.sum("length").alias("tokens"))
    before, table = 0, []
    for row in sorted(shards.collect(), key=lambda r: r["first_key"]):  # one row per file
        table.append((*row, before))
        before += row["tokens"]
    spark = docs.sparkSession
    spark.createDataFrame(table, "shard int, file string, width int, first_key long, documents long, tokens long, start long").coalesce(1).write.parquet(f"{folder}/shards")

    parts = max(1, -(-sum(row[4] for row in table) // PART_KEYS))
    places = written.groupBy("key", "shard").agg(F.min("number").alias("number"), F.count("*").alias("rows"))
    _index_parts(places, folder, parts).write.parquet(f"{folder}/parts")


def _part(key: str, parts: int) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def _index_parts(places: DataFrame, folder: str, parts: int) -> DataFrame:
    """Write the index and return the names of its files, with the number of parts in each row."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys, name = _hashed(rows["key"].to_numpy()), uuid.uuid4().hex
        levels = minimal_hash(keys)
        order = np.argsort(hash_places(levels, keys))
        found = rows.iloc[order]
        held = io.BytesIO()
        np.savez(
            held, bits=np.concatenate(levels), sizes=np.array([len(b) for b in levels]), fingerprints=_fingerprints(keys[order]),
            shard=found["shard"].to_numpy("<i4"), number=found["number"].to_numpy("<i8"), rows=found["rows"].to_numpy("<i8"),
        )
        files, top = storage(f"{folder}/keys")
        files.create_dir(top, recursive=True)
        with files.open_output_stream(f"{top}/{name}.npz") as out:
            out.write(held.getvalue())
        return pd.DataFrame({"part": rows["part"].iloc[:1], "parts": parts, "part_file": name})

    return places.withColumn("part", _part("key", parts)).groupBy("part").applyInPandas(build, "part int, parts int, part_file string")


class _Part:
    """One part of the index, read whole."""

    def __init__(self, folder: str, name: str):
        files, top = storage(f"{folder}/keys")
        with files.open_input_file(f"{top}/{name}.npz") as held:
            stored = np.load(io.BytesIO(held.read()))
            self.levels = np.split(stored["bits"], np.cumsum(stored["sizes"])[:-1])
            self.fingerprints = stored["fingerprints"]
            self.columns = [stored[name] for name in ("shard", "number", "rows")]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Which keys are known, and where those documents are."""
        keys = _hashed(keys)
        places = hash_places(self.levels, keys)
        known = (places >= 0) & (self.fingerprints[places] == _fingerprints(keys))
        return known, [column[places[known]] for column in self.columns]


def find_tokens(keys: DataFrame, folder: str, id_column: str = "doc_id") -> DataFrame:
    """Look up each key in the index: its ``shard``, first document ``number`` there and number of ``rows``.

    Unknown keys give no row; one in four billion is taken for another document.
    """
    parts = keys.sparkSession.read.schema("part int, parts int, part_file string").parquet(f"{folder}/parts")
    first = parts.first()
    count = first["parts"] if first else 1

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, part = None, None
        for batch in batches:
            names = batch.column(1).to_pylist()
            asked = batch.column(0).to_numpy()
            cuts = [0, *[k for k in range(1, len(names)) if names[k] != names[k - 1]], len(names)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a == b:
                    continue
                if names[a] != name:
                    name, part = names[a], _Part(folder, names[a])
                known, columns = part.find(asked[a:b])
                yield pa.RecordBatch.from_arrays([pa.array(asked[a:b][known]), *map(pa.array, columns)], ["key", "shard", "number", "rows"])

    asked = keys.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_KEY)).alias("key"))
    dealt = asked.withColumn("part", _part("key", count)).join(parts, "part").select("key", "part_file")
    return dealt.repartition("part_file").sortWithinPartitions("part_file").mapInArrow(look_up, "key long, shard int, number long, rows long")


def read_tokens(keys: DataFrame, folder: str, id_column: str = "doc_id") -> DataFrame:
    """The stored documents of the given keys: ``start`` (ids of all documents before), ``n_tokens`` and ``ids``, little-endian 32-bit integers.

    Repeated keys are looked up once. A key that several rows were stored under gives them all.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = storage(f"{folder}/ids")
        name, ends, held = None, None, None
        for batch in batches:
            out, size = [], 0
            for key, file, width, base, number, rows in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if file != name:
                    if held:
                        held.close()
                    with files.open_input_file(f"{top}/{file}.ends") as stored:
                        ends = np.frombuffer(stored.read(), "<i8")
                    name, held = file, io.BufferedReader(files.open_input_file(f"{top}/{file}.ids"), 1 << 20)
                for k in range(number, number + rows):
                    start = int(ends[k - 1]) if k else 0
                    held.seek(width * start)
                    ids = np.frombuffer(held.read(width * (int(ends[k]) - start)), f"<u{width}").astype("<u4").tobytes()
                    out.append((key, base + start, len(ids) // 4, ids))
                    size += len(ids)
                    if size > BLOCK_BYTES:
                        yield _documents(out)
                        out, size = [], 0
            yield _documents(out)

    shards = keys.sparkSession.read.schema("shard int, file string, width int, start long").parquet(f"{folder}/shards")
    found = find_tokens(keys.select(id_column).distinct(), folder, id_column)
    dealt = found.join(shards, "shard").select("key", "file", "width", "start", "number", "rows")
    ids = dealt.repartition("file").sortWithinPartitions("file", "number").mapInArrow(read, "key long, start long, n_tokens long, ids binary")
    return ids.select(F.when(F.col("key") != NO_KEY, F.col("key")).alias(id_column), "start", "n_tokens", "ids")


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["key", "start", "n_tokens", "ids"])


def stored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files, find each again by its key and report where it lies, with a checksum of its ids."""
    docs, folder = load(spark, tables, "documents"), scratch_path(spark, "token-files")
    write_tokens(docs, folder)
    return read_tokens(docs, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
