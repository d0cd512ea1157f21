"""Group the spelling variants of words by small edits.

Two words are near if one code point inserted, deleted or replaced turns one
into the other. Such an edit changes how often each letter occurs very little:
the squared distance between the words' letter counts is at most two. Products
of count matrices (Gram matrices) give these distances for whole blocks of
words, and only pairs within the bound are compared letter by letter.

Only words of equal or adjacent length can be near, so blocks hold words of one
length. They are divided further by the letters' classes: an edit moves at most
one letter from one class to another, so a word meets its own block and those
one step away, however large the vocabulary is.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstack.llm.staging import in_block_pairs, staged
from clickstack.tables import load

#: Letters are divided into so many classes, by code point.
CLASSES = 5
#: Words compared in one task at most, twice over; larger blocks are cut and met in pairs.
BLOCK_WORDS = 1 << 15
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 400_000
#: Cells of one product of count matrices.
PRODUCT_CELLS = 1 << 23

_RUNS = re.compile("[A-Za-zÀ-ÿ]+")


def damaged_word_counts(docs: DataFrame, one_in: int = 97, least_length: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Occurrences ``n`` of every ``word``, where one in ``one_in`` has lost a letter.

    Words are runs of the letters A to Z and U+00C0 to U+00FF with A to Z
    lower-cased. A checksum of the document's id and the word decides which
    ones lose a letter, and which letter, so the same rows always give the same
    words. Words shorter than ``least_length`` code points are left out after
    that. A null text has no words; a null id counts as an empty one.
    """

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = Counter(_RUNS.findall(text.as_py().lower().decode("utf-8", "replace")))  # bytes: only A to Z change
                start = zlib.crc32(f"{key}:".encode())
                for word, n in words.items():
                    chosen = zlib.crc32(word.encode(), start)
                    if chosen % one_in == 0:
                        at = chosen % len(word)
                        word = word[:at] + word[at + 1 :]
                    if len(word) >= least_length:
                        total[word] += n
                if len(total) > COUNTED_WORDS:
                    yield table(total)
                    total.clear()
        yield table(total)

    rows = docs.where(F.col(text_column).isNotNull()).select(F.coalesce(F.col(id_column).cast("string"), F.lit("")), F.col(text_column).cast("binary"))
    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words one after another, each one's word, and the words' lengths."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    lengths = np.array([len(w) for w in words], np.int64)
    return points, np.repeat(np.arange(len(words)), lengths), lengths


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word in its own block, and as a visitor in one of each two blocks that an edit leads between."""
    up = np.eye(CLASSES, dtype=np.int64)
    steps = [np.zeros(CLASSES, np.int64), *up, *(up[b] - up[a] for a in range(CLASSES) for b in range(a + 1, CLASSES))]
    for batch in batches:
        if not batch.num_rows:
            continue
        points, owner, _ = _letters(batch.column(0).to_pylist())
        classes = np.bincount(owner * CLASSES + points % CLASSES, minlength=batch.num_rows * CLASSES).reshape(-1, CLASSES)
        for k, step in enumerate(steps):
            to = classes + step
            fits = np.flatnonzero((to >= 0).all(axis=1))
            rows = batch.take(pa.array(fits))
            blocks = [" ".join(map(str, row)) for row in to[fits].tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.string()), *rows.columns, pa.array(np.full(len(fits), k > 0))], ["cell", "word", "n", "visits"])


def one_edit_apart(points: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of rows of ``points`` differ by exactly one edit; shorter words are padded with 0 at their end."""
    swap = lengths[a] > lengths[b]
    a, b = np.where(swap, b, a), np.where(swap, a, b)
    short, long = points[a], points[b]
    differ = short != long
    same = lengths[a] == lengths[b]
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), lengths[a])
    # One letter more: behind the first difference, the longer word goes on as the shorter one, a place later.
    behind = np.arange(points.shape[1] - 1) >= first[:, None]
    shifted = ((short[:, :-1] != long[:, 1:]) & behind).any(axis=1)
    return np.where(same, differ.sum(axis=1) == 1, (lengths[b] == lengths[a] + 1) & ~shifted)


def near_pairs(words: list[str], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``words`` of all near pairs between ``left`` and ``right``."""
    points, owner, lengths = _letters(words)
    width = int(lengths.max()) + 1
    alphabet, letter = np.unique(points, return_inverse=True)
    # Products of counts are exact as long as their sums stay below the type's integers.
    kind = np.float32 if width < 4000 else np.float64
    counts = np.bincount(owner * len(alphabet) + letter, minlength=len(words) * len(alphabet)).reshape(len(words), -1).astype(kind)
    squares = (counts * counts).sum(axis=1)
    spelled = np.zeros((len(words), width), np.uint32)
    spelled[owner, np.arange(len(points)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = points
    found, step = [], max(1, PRODUCT_CELLS // max(1, len(right)))
    other, other_squares = np.ascontiguousarray(counts[right].T), squares[right]
    for k in range(0, len(left), step):
        rows = left[k : k + step]
        distances = counts[rows] @ other
        distances *= -2
        distances += other_squares
        distances += squares[rows, None]
        a, b = np.nonzero(distances <= 2)
        a, b = rows[a], right[b]
        size = max(1, PRODUCT_CELLS // width)
        for part in range(0, len(a), size):
            x, y = a[part : part + size], b[part : part + size]
            near = one_edit_apart(spelled, lengths, x, y)
            found.append((x[near], y[near]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word of a block: its near words there, and the best of them."""
    words, n, visits = rows["word"].tolist(), rows["n"].to_numpy(), rows["visits"].to_numpy()
    at = np.arange(len(words))
    if rows["i"].iloc[0] == rows["j"].iloc[0]:
        home = at[~visits]
        a, b = near_pairs(words, home, at) if len(home) else (at[:0], at[:0])
        once = visits[b] | (a < b)
        a, b = a[once], b[once]
    else:
        first = (rows["block"] == rows["i"]).to_numpy()
        a, b = near_pairs(words, at[first], at[~first])
        met = ~(visits[a] & visits[b])
        a, b = a[met], b[met]
    word, near = np.concatenate((a, b)), np.concatenate((b, a))
    rank = np.empty(len(words), np.int64)
    rank[sorted(at.tolist(), key=words.__getitem__)] = at
    order = np.lexsort((rank[near], -n[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    spelled, best = np.array(words, object), near[first]
    return pd.DataFrame({"word": pd.Series(spelled[word[first]], dtype=object), "n_near": np.diff(np.append(first, len(word))), "near": pd.Series(spelled[best], dtype=object), "near_n": n[best]})


def near_words(words: DataFrame) -> DataFrame:
    """Per ``word`` that has near ones: their number ``n_near``, the most frequent one ``near`` and its count ``near_n``.

    ``words`` has distinct values in ``word`` and their counts in ``n``. Of
    equally frequent near words the first in code-point order is taken.
    """
    dealt = words.select("word", "n").mapInArrow(_dealt, "cell string, word string, n long, visits boolean")
    met = in_block_pairs(staged(dealt, "word-cells"), "cell", "word", BLOCK_WORDS)
    found = met.groupBy("cell", "i", "j").applyInPandas(_compare, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.near", (-F.col("best.order")).alias("near_n"))


def variant_groups(words: DataFrame, times: int = 2) -> DataFrame:
    """Lead every word to the form it is a variant of, and on to the last one.

    A word's ``form`` is its most frequent near word, if that is at least
    ``times`` as frequent (two or more, so that forms never lead in a circle);
    ``root`` is where following the forms ends, the word itself without one.
    Returns every word with ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    near = near_words(words)
    wins = F.col("near_n") >= times * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word", F.when(wins, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(wins, F.col("near_n")).alias("form_n")
    )
    formed = staged(formed, "word-forms")
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:  # each pass doubles the steps taken
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            break
    return formed.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables: str) -> DataFrame:
    """Spelling variants among all words that occur three times or more in the documents."""
    counts = damaged_word_counts(load(spark, tables, "documents"))
    return variant_groups(staged(counts.where("n >= 3"), "words"))
