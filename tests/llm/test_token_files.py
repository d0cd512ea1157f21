"""Token files and their index: exact round trips on made-up texts."""

import os
import random

import numpy as np
import pytest

from clickstack.llm import token_files
from clickstack.llm.text import mixed

# Made-up texts with every kind of white space, special strings and scripts.
TEXTS = [
    None, "", " ", "\n", "a", " a", "a ", "one two  three\n\nfour \n five\tsix", "it's we'll 12 34.5 -- x_y", "line\nline\nline",
    "<|endoftext|> is text", "nb sp  wide", "中文没有空格 " * 40, "r\r\nn \r\n m", "été çà où", "x" * 50_000, "\x1c a \x85 b", "word " * 20_000,
]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    made = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    made.encode_special_tokens = True
    return made


def test_documents_come_back_by_key(spark, workdir, monkeypatch, tokenizer):
    monkeypatch.setattr(token_files, "PART_KEYS", 40)
    draw = random.Random(1)
    texts = {k * 3 - 50: text for k, text in enumerate(TEXTS)}
    texts |= {1000 + k: " ".join(draw.choices(["The", "cat,", "sat.\nOn", "naïve", "1999", "(mat)"], k=draw.randint(1, 60))) for k in range(300)}
    rows = [*texts.items(), (None, "no key"), (7000, "twice"), (7000, "twice"), (7000, "and once")]
    docs = spark.createDataFrame([(k, t, "x", "y", 1) for k, t in rows], "doc_id long, text string, key string, shard string, start int").repartition(5)
    folder = f"{workdir}/tokens"
    token_files.write_tokens(docs, folder)
    found = {}
    for row in token_files.read_tokens(docs, folder).collect():
        found.setdefault(row["doc_id"], []).append((row["start"], row["n_tokens"], np.frombuffer(row["ids"], "<u4").tolist()))
    start = 0
    for key, group in [(None, ["no key"])] + [(k, [t]) for k, t in sorted(texts.items())] + [(7000, ["and once", "twice", "twice"])]:
        got = sorted(found.pop(key))
        assert len(got) == len(group)
        for (at, length, ids), text in zip(got, group, strict=True):
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
            assert (at, length) == (start, len(ids))
            start += length
    assert not found

    unknown = spark.createDataFrame([(k,) for k in range(100_000, 103_000)], "doc_id long")
    assert token_files.find_tokens(unknown, folder).isEmpty()
    one = token_files.read_tokens(spark.createDataFrame([(1003,)], "doc_id long"), folder).first()
    assert tokenizer.decode(np.frombuffer(one["ids"], "<u4")[:-1].tolist()) == texts[1003]


def test_no_documents(spark, workdir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(docs, f"{workdir}/none")
    assert token_files.read_tokens(docs, f"{workdir}/none").isEmpty()


@pytest.mark.parametrize("count", [1, 2, 63, 5000, 200_000])
def test_hash_is_minimal_and_perfect(count):
    keys = mixed(np.arange(count, dtype=np.uint64) * np.uint64(17))
    levels = token_files.minimal_hash(keys)
    assert sorted(token_files.hash_places(levels, keys)) == list(range(count))
    assert count < 1000 or sum(map(len, levels)) * 8 < 5 * count
