"""Spelling variants and source divergence against plain recomputations on made-up words."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickstack.llm import divergence, spelling
from clickstack.llm.transducer import Transducer

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def edits(word, letters):
    cut = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    return {a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in letters} | {a + c + b[1:] for a, b in cut if b for c in letters} - {word}


def groups_by_hand(counts):
    letters = set("".join(counts))
    near = {w: edits(w, letters) & counts.keys() - {w} for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
    out = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, n, len(near[word]), counts[form[word]] if form[word] else None)
    return out


@pytest.mark.parametrize("block", [1 << 15, 60])
def test_variant_groups(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    draw = random.Random(block)
    words = {"".join(draw.choices("abéz", k=draw.randint(4, 6))) for _ in range(500)} | {"x" * 3000, "x" * 3001, "x" * 2999 + "y", "lonely", "\U0001d4b3bcde", "\U0001d4b3bcdf"}
    counts = {w: draw.choice([1, 1, 2, 3, 3, 5, 8, 20, 41, 90]) for w in words}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    got = {r["word"]: tuple(r)[1:] for r in spelling.variant_groups(rows).collect()}
    assert got == groups_by_hand(counts)
    assert spelling.variant_groups(rows.limit(0)).isEmpty()


def test_damaged_words(spark):
    draw = random.Random(3)
    texts = [None, "", "12 34", "ÀÉ àé ÀÉÎÕÜ", "don't Don'T", "a" * 9000] + [" ".join(draw.choices(["Alpha", "betA", "gamma-ray", "été", "Straße", "longword"], k=90)) for _ in range(60)]
    rows = [*enumerate(texts), (None, "alpha alpha"), (5, "again again")]
    want = Counter()
    for key, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            chosen = zlib.crc32(f"{'' if key is None else key}:{word}".encode())
            at = chosen % len(word) if chosen % 7 == 0 else len(word)
            want[word[:at] + word[at + 1 :]] += 1
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, n int")
    got = {r["word"]: r["n"] for r in spelling.damaged_word_counts(docs, one_in=7).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 5}


def test_transducer_places_and_spells():
    draw = random.Random(5)
    terms = sorted({bytes(draw.choices(b"ab\xc3\xff", k=draw.randint(0, 7))) for _ in range(3000)})
    made = Transducer.build(terms)
    assert made.places(terms).tolist() == list(range(len(terms)))
    others = [t + b"q" for t in terms] + [b"zz"]
    assert set(made.places(others).tolist()) == {-1}
    assert [made.term(k) for k in range(len(terms))] == terms
    endings = Transducer.build(sorted(bytes([a, b]) + b"ending" for a in range(60) for b in range(60)))
    assert len(endings.final) == 9  # one state a letter, whatever the number of terms
    assert Transducer.build([]).places([b"a", b""]).tolist() == [-1, -1]


def shares(counts, terms):
    total = sum(counts[t] for t in terms)
    return [1 + 10**9 * (counts[t] + 1) // (total + len(terms)) for t in terms]


def divergence_by_hand(rows, least, top):
    held, used, out = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        held[lang or ""].update(set(terms))
        used[lang or "", source or ""].update(terms)
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least]
        of_lang = {source: counts for (name, source), counts in used.items() if name == lang}
        p = {source: shares(counts, kept) for source, counts in of_lang.items()}
        q = shares(sum(of_lang.values(), Counter()), kept)
        for source, counts in of_lang.items():
            pairs = [(-sum((a - b) ** 2 // b for a, b in zip(p[source], p[other], strict=True)), other.encode()) for other in of_lang if other != source]
            more = [(-((a - b) ** 2 // b), t.encode()) for t, a, b in zip(kept, p[source], q, strict=True) if counts[t] and a > b]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("sources", [200, 2])
def test_source_divergence(spark, monkeypatch, sources):
    monkeypatch.setattr(divergence, "COMPARED_SOURCES", sources)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 7)
    monkeypatch.setattr(divergence, "COUNTED_TERMS", 50)
    draw = random.Random(sources)
    words = ["The", "the", "été", "Été", "naïve", "中文", "a1b", "x-y", *("w" + c for c in "abcdefghijkl")]
    rows = [(" ".join(draw.choices(words, weights=range(20, 0, -1), k=draw.randint(1, 12))), draw.choice(["en", "fr", None]), draw.choice(["s1", "s2", "é", "s10", None])) for _ in range(160)]
    rows += [(None, "en", "empty"), ("", "none", "a"), (None, "none", "b"), ("rare", "none", None), ("alone " * 5000, "one", "only"), ("alone", "one", "only"), ("alone", "one", "only")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, place string").repartition(3)
    got = divergence.source_divergence(docs, top_terms=4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got))
    assert set(got) == divergence_by_hand(rows, 3, 4)
    assert divergence.source_divergence(docs.limit(0)).isEmpty()


def test_long_words_are_compared_exactly():
    words = ["a" * 9000, "a" * 8999 + "b", "a" * 9001, "b" * 9000]
    a, b = spelling.near_pairs(words, np.arange(4), np.arange(4))
    assert {(x, y) for x, y in zip(a.tolist(), b.tolist(), strict=True) if x < y} == {(0, 1), (0, 2)}
