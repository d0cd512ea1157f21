"""Language-model scores of documents from all segmentations of their words.

The pieces of an existing subword vocabulary form a lattice over each word: a
piece that begins words, then inner pieces, then a stop. The vocabulary's own
ranks give the first weights; the corpus refines them by expected counts over
all segmentations. A word's probability is the sum over all its segmentations,
one of which is the word as a whole, as often as training text has it. Each
distinct word is scored once; frequent words are then added up where the text
is read, and rare ones through a join.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstack.llm.staging import staged
from clickstack.llm.text import mixed, text_blocks
from clickstack.tables import load

#: Words that every worker keeps with their scores; all others are joined.
FREQUENT_WORDS = 50_000
#: Distinct words counted by a task before it hands them on.
COUNTED_WORDS = 200_000
#: Bytes of words that are worked on at a time.
BLOCK_BYTES = 1 << 16
#: Rounds of refining the pieces' weights.
ROUNDS = 1


@dataclass
class Pieces:
    """Pieces and their beginnings by hash, in its order, with log probabilities as ``first`` of a word or ``inner`` ones.

    ``bare`` is that of beginning a word with an inner piece, ``stop`` that of
    ending it. The hashes have one more entry, for strings that begin no piece.
    """

    hashes: np.ndarray
    first: np.ndarray
    inner: np.ndarray
    bare: float
    stop: float

    def weighted(self, first: np.ndarray, inner: np.ndarray, bare: float, stop: float) -> Pieces:
        """The same pieces with probabilities in proportion to these weights."""
        with np.errstate(divide="ignore"):
            begin, rest = math.log(first.sum() + bare), math.log(inner.sum() + stop)
            return Pieces(self.hashes, np.log(first) - begin, np.log(inner) - rest, math.log(bare) - begin, math.log(stop) - rest)

    def find(self, words: np.ndarray) -> list[np.ndarray]:
        """For each length from 1, the pieces at each position of ``words`` (bytes, words), up to the longest there is."""
        codes, none = _CODES[words], len(self.hashes) - 1
        size, count = words.shape
        codes, place, run, found = codes.ravel(), np.arange(size * count), np.uint64(0), []
        for k in range(size):
            run = run * _STEP + codes[place + k * count]
            at = np.searchsorted(self.hashes[:-1], run)
            known = self.hashes[at] == run
            place, run, at = place[known], run[known], at[known]
            if not len(place):
                break
            found.append(np.full((size - k, count), none))
            found[-1].ravel()[place] = at
            more = place < (size - k - 1) * count
            place, run = place[more], run[more]
        return found

    def forward(self, found: list[np.ndarray]) -> np.ndarray:
        """Log probability of reaching each position of each word, over all segmentations so far."""
        (size, count), most = found[0].shape, len(found)
        # The pieces that end at each position, longest first, beside the places where they begin.
        ending = np.full((size + 1, most, count), -np.inf)
        for k, at in enumerate(found, 1):
            ending[k:, most - k] = self.inner[at]
        reached = np.full((most + size + 1, count), -np.inf)
        reached[most] = self.bare
        for j in range(1, size + 1):
            ways = _log_sum(reached[j : j + most] + ending[j])
            reached[most + j] = np.logaddexp(ways, self.first[found[j - 1][0]]) if j <= most else ways
        return reached[most:]

    def log_probability(self, words: np.ndarray, sizes: np.ndarray | None = None) -> np.ndarray:
        """Of each word of ``words`` (bytes, words), summed over all of its segmentations.

        ``sizes`` says how many bytes of each count; all, if it isn't given.
        """
        ends = np.full(words.shape[1], len(words)) if sizes is None else sizes
        return self.forward(self.find(words))[ends, np.arange(len(ends))] + self.stop

    def expected(self, words: np.ndarray, sizes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, float]:
        """How often the words use each piece as first and as inner one, and how often they begin without.

        ``sizes``, where given, must ascend.
        """
        found = self.find(words)
        (size, count), most = words.shape, len(found)
        ends = np.full(count, size) if sizes is None else sizes
        reached = self.forward(found)
        total = reached[ends, np.arange(count)]
        beginning = np.full((size, most, count), -np.inf)
        for k, at in enumerate(found, 1):
            beginning[: size - k + 1, k - 1] = self.inner[at]
        ahead = np.full((size + most + 1, count), -np.inf)
        ahead[ends, np.arange(count)] = 0.0
        shorter = np.searchsorted(ends, np.arange(size), side="right")
        for i in range(size - 1, -1, -1):
            ahead[i, shorter[i] :] = _log_sum(beginning[i, :, shorter[i] :] + ahead[i + 1 : i + 1 + most, shorter[i] :])
        first, inner = np.zeros(len(self.first)), np.zeros(len(self.first))
        for k, at in enumerate(found, 1):
            use = np.exp(reached[: size - k + 1] + self.inner[at] + ahead[k : size + 1] - total)
            inner += np.bincount(at.ravel(), use.ravel(), len(inner))
            first += np.bincount(at[0], np.exp(self.first[at[0]] + ahead[k] - total), len(first))
        return first, inner, float(np.exp(self.bare + ahead[0] - total).sum())


_STEP = np.uint64(0x9E3779B97F4A7C15)
_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


def _log_sum(logs: np.ndarray) -> np.ndarray:
    most = np.maximum.reduce(logs)
    return most + np.log(np.add.reduce(np.exp(logs - most)))


def _hash(piece: bytes) -> int:
    run = 0
    for byte in piece:
        run = (run * int(_STEP) + int(_CODES[byte])) % (1 << 64)
    return run


def read_pieces(path: str) -> Pieces:
    """Pieces of a SentencePiece vocabulary, weighted by their rank in it; every single byte is added."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    weights: dict[bytes, list[float]] = {bytes((k,)): [0.0, 1e-5] for k in range(256)}
    for k in range(model.get_piece_size()):
        if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k)):
            piece = model.id_to_piece(k)
            if bare := piece.lstrip("▁").lower().encode():
                weights.setdefault(bare, [0.0, 0.0])[piece[0] != "▁"] += 1 / (10 - model.get_score(k))
    for piece in list(weights):
        for k in range(1, len(piece)):
            weights.setdefault(piece[:k], [0.0, 0.0])
    order = sorted((_hash(piece), piece) for piece in weights)
    hashes = np.array([h for h, _ in order] + [0], np.uint64)
    table = np.array([weights[piece] for _, piece in order] + [[0.0, 0.0]])
    empty = Pieces(hashes, table[:, 0], table[:, 1], 0.0, 0.0)
    return empty.weighted(table[:, 0], table[:, 1], 0.01, 1.0)


def by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Positions of words of similar length, their bytes (bytes, words) and lengths; never an empty word.

    Shorter words are filled up by at most an eighth, so that long ones, which
    rarely have equal lengths, are worked on side by side too.
    """
    words = words.cast(pa.large_binary())
    ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    sizes = np.diff(ends)
    order = np.argsort(sizes, kind="stable")
    ordered = sizes[order]
    at = int(np.searchsorted(ordered, 0, side="right"))
    while at < len(order):
        longest = int(ordered[at]) * 9 // 8
        stop = min(int(np.searchsorted(ordered, longest, side="right")), at + max(1, BLOCK_BYTES // longest))
        part = order[at:stop]
        step = np.arange(ordered[stop - 1])[:, None]
        yield part, np.where(step < sizes[part], data[np.minimum(ends[part] + step, len(data) - 1)], 0), sizes[part]
        at = stop


def refine(words: DataFrame, pieces: Pieces) -> Pieces:
    """Weights from expected counts over all segmentations of each distinct word of ``words``."""
    size = len(pieces.first)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * size + 2)
        for batch in batches:
            for rows, letters, sizes in by_length(batch.column(0)):
                first, inner, bare = pieces.expected(letters, sizes)
                total += np.concatenate((first, inner, [bare, len(rows)]))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "n"])

    rows = words.select("word").mapInArrow(expect, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(2 * size + 2)
    total[rows["place"].to_numpy()] = rows["n"].to_numpy()
    first, inner = (np.where(np.isfinite(old), new + 0.01, 0.0) for old, new in ((pieces.first, total[:size]), (pieces.inner, total[size : 2 * size])))
    return pieces.weighted(first, inner, total[-2] + 0.01, total[-1] + 0.01)


def _count_words(docs: DataFrame) -> DataFrame:
    """Training occurrences of each distinct word of the rows ``text``, ``learn``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bool, Counter[bytes]] = {True: Counter(), False: Counter()}

        def hand_on() -> Iterator[pa.RecordBatch]:
            for learn, words in seen.items():
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array([n if learn else 0 for n in words.values()], pa.int64())], ["word", "c"])
                words.clear()

        for batch in batches:
            learns = batch.column(1).to_pylist()
            for row, offsets, data in text_blocks(batch.column(0)):
                data = data.tobytes().lower()
                for learn, a, b in zip(learns[row:], offsets[:-1], offsets[1:], strict=False):
                    seen[learn].update(data[a:b].split())
                if sum(map(len, seen.values())) > COUNTED_WORDS:
                    yield from hand_on()
        yield from hand_on()

    return docs.select("text", "learn").mapInArrow(count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def score_documents(docs: DataFrame, vocabulary: str, learn: F.Column | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text by a word unigram model and by the subword lattice.

    ``vocabulary`` is the path of a SentencePiece file that the driver can
    read. The models learn from the rows where ``learn`` holds, by default all
    with text. A text is its words (A to Z lower-cased, cut at ASCII white
    space) and one end token; a null text is an empty one.

    Returns one row per input row: the id, ``n_tokens``, ``n_known`` (tokens
    that training text has), ``train_tokens``, ``base_score`` (the unigram
    model, with half an occurrence added to each token) and ``score`` (the
    lattice), both as log10 probabilities.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"), F.coalesce(learn if learn is not None else F.lit(True), F.lit(False)).alias("learn"))
    counted = staged(_count_words(rows), "words")
    ends = rows.where("learn").count()
    tokens, distinct, once = counted.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0), F.count_if(F.col("c") == 1)).first()
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    unseen = (once + 1) / (tokens + 1)  # share of tokens that are new words, by those seen once
    pieces = read_pieces(vocabulary)
    for _ in range(ROUNDS if distinct > 1 else 0):
        pieces = refine(counted.where("c > 0"), pieces)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = np.zeros(len(batch))
            for rows, letters, sizes in by_length(batch.column(0)):
                new[rows] = pieces.log_probability(letters, sizes) / math.log(10)
            seen = np.log10(np.maximum(batch.column(1).to_numpy() * (1 - unseen) / max(tokens, 1), 1e-300))
            both = np.maximum(seen, new + math.log10(unseen)), np.minimum(seen, new + math.log10(unseen))
            total = both[0] + np.log1p(10.0 ** (both[1] - both[0])) / math.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(total)], ["word", "c", "score"])

    scored = staged(counted.mapInArrow(score, "word binary, c long, score double"), "scores")
    top = scored.orderBy(F.desc("c"), "word").limit(FREQUENT_WORDS).toArrow()
    place = {word: k for k, word in enumerate(top["word"].to_pylist())}
    # One more entry, for words that aren't among them: nothing to add yet.
    known = np.append(top["c"].to_numpy() > 0, False)
    half = np.append(np.log10(top["c"].to_numpy() + 0.5), 0.0)
    lattice = np.append(top["score"].to_numpy(), 0.0)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column(2)):
                data = data.tobytes().lower()
                sums, rare, owner = [], [], []
                for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                    words = data[a:b].split()
                    at = np.fromiter(map(place.get, words, repeat(len(place))), np.int64, len(words))
                    sums.append((len(words) + 1, known[at].sum(), half[at].sum(), lattice[at].sum()))
                    others = [words[i] for i in np.flatnonzero(at == len(place)).tolist()]
                    rare += others
                    owner += [k] * len(others)
                index = pa.array([*range(len(sums)), *owner], pa.int64())
                filler = [0] * len(rare)
                columns = [pa.array([*x, *filler], t) for x, t in zip(zip(*sums, strict=True), (pa.int64(), pa.int64(), pa.float64(), pa.float64()), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(row, len(sums)).take(index) for c in (0, 1)), pa.array([*[None] * len(sums), *rare], pa.binary()), *columns], ["row", "id", "word", "tokens", "known", "half", "lattice"]
                )

    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "id", "text")
    schema = numbered.select("row", "id", F.lit(b"").alias("word"), *[F.lit(0).cast("long").alias(c) for c in ("tokens", "known")], *[F.lit(0.0).alias(c) for c in ("half", "lattice")]).schema
    for field in schema:
        field.nullable = True
    added = numbered.mapInArrow(add_up, schema).join(scored, "word", "left")
    total = added.groupBy("row", "id").agg(
        F.sum("tokens").alias("n_tokens"),
        F.sum(F.col("known") + F.when(F.col("c") > 0, 1).otherwise(0)).alias("n_known"),
        F.sum(F.col("half") + F.coalesce(F.log10(F.col("c") + 0.5), F.lit(0.0))).alias("half"),
        F.sum(F.col("lattice") + F.coalesce("score", F.lit(0.0))).alias("lattice"),
    )
    end_score = math.log10(ends * (1 - unseen) / tokens) if ends else 0.0
    return total.select(
        F.col("id").alias(id_column),
        "n_tokens",
        (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("half") + math.log10(ends + 0.5) - F.col("n_tokens") * math.log10(tokens + 0.5 * (distinct + 1))).alias("base_score"),
        (F.col("lattice") + end_score).alias("score"),
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of all documents; those held out can test what the others taught."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    found = score_documents(load(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
