"""Byte-level BPE encoding and decoding of whole texts.

Encoding runs each match of the split pattern through a finite-state
transducer over bytes. Reading bytes, it follows every token that may be under
way at once. In a BPE encoding, each token must be one that merging leaves
alone beside its left neighbour, and for every prefix there is exactly one
such sequence; so the transducer names the last token of the text so far, and
once all tokens under way go back to the same place, what lies before it is
final and is emitted. States and transitions are plain numbers, made when first
needed and kept up to a limit. Decoding joins token bytes and resumes characters that are
cut between blocks with a small UTF-8 state machine.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstack.llm.text import text_blocks
from clickstack.tables import load

#: How the public tokenizers with these rank files cut a text before encoding.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded matches, states and pairs of neighbours that each Python worker keeps at most.
CACHED_MATCHES, CACHED_STATES, CACHED_PAIRS = 300_000, 300_000, 400_000
#: Bytes of a match that are read before the tokens final by then are emitted.
LOOKAHEAD = 4096
#: Tokens decoded at a time.
DECODE_TOKENS = 1 << 16


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 text and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def halves(ranks: dict[bytes, int], token: bytes) -> tuple[bytes, ...]:
    """The last two parts that plain BPE joins to make a token.

    BPE merges the neighbours of least rank, leftmost first, until none can
    merge. More than two parts come back for a token that merging can't make.
    """
    parts = [token[k : k + 1] for k in range(len(token))]
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, len(ranks) << 8), k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if rank >= len(ranks) << 8:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return tuple(parts)


class Encoder(dict):
    """The ids of text matches, as little-endian 32-bit integers; made when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.names = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for rank, token in self.names.items()}
        # The tree of tokens: from a node and a byte to a node, and the token that ends at a node.
        self.tree: dict[int, int] = {}
        self.ending: dict[int, int] = {}
        self.depth = array("H", [0])
        self.grows = {0}
        for token, rank in ranks.items():
            node = 0
            for depth, byte in enumerate(token, 1):
                self.grows.add(node)
                node = self.tree.setdefault(node << 8 | byte, len(self.tree) + 1)
                if node == len(self.depth):
                    self.depth.append(depth)
            self.ending[node] = rank
        self.edges: dict[int, dict[bytes, list[tuple[bytes, float]]]] = {0: {}, -1: {}}
        self.pairs: dict[int, bool] = {}
        self.older: dict[str, bytes] = {}
        self.restart()

    def restart(self, under_way: tuple[int, ...] = (-1, 0)) -> int:
        """Forget all states but the first and the given one, whose number comes back."""
        self.states: dict[tuple[int, ...], int] = {}
        self.open: list[tuple[int, ...]] = []
        self.moves: dict[int, int] = {}
        self.number((-1, 0))
        return self.number(under_way)

    def number(self, under_way: tuple[int, ...]) -> int:
        """The state in which these tokens may be under way: for each, the token before it and its place in the tree."""
        if (state := self.states.get(under_way)) is None:
            state = self.states[under_way] = len(self.open)
            self.open.append(under_way)
        return state

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts that a token's outer end passes through as it is merged, with the rank that takes each up.

        Side 0 is the left end, side -1 the right one. A token that merging can't make has none.
        """
        known = self.edges[side]
        if (path := known.get(token)) is None:
            parts = halves(self.ranks, token)
            if len(parts) == 1:
                path = [(token, float("inf"))]
            elif len(parts) > 2 or not all(self.edge(part, side) for part in parts):
                path = []
            else:
                path = [*self.edge(parts[side], side)[:-1], (parts[side], self.ranks[token]), (token, float("inf"))]
            known[token] = path
        return path

    def stays(self, left: int, right: int) -> bool:
        """Whether merging keeps two neighbouring tokens apart and whole; -1 is the start of the text."""
        theirs = self.edge(self.names[right], 0)
        if left < 0 or not theirs:
            return bool(theirs)
        ours = self.edge(self.names[left], -1)
        i = j = 0
        while i < len(ours) and j < len(theirs):
            (a, a_taken), (b, b_taken) = ours[i], theirs[j]
            across = self.ranks.get(a + b)
            if across is not None and across < a_taken and across <= b_taken:
                return False
            if a_taken <= b_taken:
                i += 1
            else:
                j += 1
        return True

    def step(self, state: int, byte: int) -> int:
        """Read one byte: the next state, and in the lower 24 bits the last token of the text so far."""
        ahead, ended = [], None
        under_way = self.open[state]
        for before, node in zip(under_way[::2], under_way[1::2], strict=True):
            if (node := self.tree.get(node << 8 | byte)) is None:
                continue
            if node in self.grows:
                ahead += (before, node)
            if ended is None and (token := self.ending.get(node)) is not None:
                pair = before << 24 | token
                if (stays := self.pairs.get(pair)) is None:
                    stays = self.pairs[pair] = self.stays(before, token)
                if stays:
                    ended = token
        move = self.moves[state << 8 | byte] = self.number((*ahead, ended, 0)) << 24 | ended
        return move

    def back(self, last: list[int], end: int) -> list[int]:
        """The tokens up to ``end``, from the last token at every place."""
        tokens = []
        while end:
            tokens.append(last[end - 1])
            end -= self.sizes[tokens[-1]]
        return tokens[::-1]

    def agreed(self, last: list[int], state: int) -> int:
        """The latest place that all tokens under way go back to."""
        ends = {len(last) - self.depth[node] for node in self.open[state][1::2]}
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(end - self.sizes[last[end - 1]])
        return ends.pop()

    def tokens(self, data: bytes) -> list[int]:
        """The token ids of one match."""
        state, last, final = 0, [], []
        for start in range(0, len(data), LOOKAHEAD):
            if start:
                place = self.agreed(last, state)
                final += self.back(last, place)
                del last[:place]
            if len(self.open) > CACHED_STATES:
                state = self.restart(self.open[state])
            if len(self.pairs) > CACHED_PAIRS:
                self.pairs.clear()
            moves = self.moves
            for byte in data[start : start + LOOKAHEAD]:
                if (move := moves.get(state << 8 | byte)) is None:
                    move = self.step(state, byte)
                state = move >> 24
                last.append(move & 0xFFFFFF)
        return final + self.back(last, len(last))

    def __missing__(self, match: str) -> bytes:
        if (out := self.older.get(match)) is None:
            data = match.encode("utf-8", "replace")
            whole = self.ranks.get(data)
            out = array("I", self.tokens(data) if whole is None else [whole]).tobytes()
        if 2 * len(self) >= CACHED_MATCHES:  # those asked for again since then move on to the new half
            self.older = dict(self)
            self.clear()
        self[match] = out
        return out


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    return Encoder(read_ranks(path))


@lru_cache(maxsize=1)
def _tokens(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def _encoded(batches: Iterable[pa.RecordBatch], ranks: str, pattern: str) -> Iterator[pa.RecordBatch]:
    encoder, split = _encoder(ranks), regex.compile(pattern).findall
    for batch in batches:
        for row, offsets, data in text_blocks(batch.column(1)):
            data = data.tobytes()
            ids = [b"".join(map(encoder.__getitem__, split(data[a:b].decode("utf-8", "replace")))) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(ids)), pa.array(ids, pa.binary())], ["id", "ids"])


def _id_and_text(docs: DataFrame, text_column: str, id_column: str) -> DataFrame:
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary"))


def encode(docs: DataFrame, ranks: str, text_column: str = "text", id_column: str = "doc_id", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Each document's id and its token ids (``ids``, little-endian 32-bit integers).

    ``ranks`` is the path of a rank file that every worker can read. The whole
    text is encoded, without special tokens; a null text is an empty one and
    has no tokens.
    """
    encoded = _id_and_text(docs, text_column, id_column).mapInArrow(lambda batches: _encoded(batches, ranks, pattern), "id long, ids binary")
    return encoded.withColumnRenamed("id", id_column)


def unfinished(data: bytes) -> int:
    """How many bytes at the end begin a UTF-8 character that more bytes could complete."""
    for back in range(1, min(3, len(data)) + 1):
        lead = data[-back]
        if lead & 0xC0 != 0x80:  # not a continuation
            wanted = 2 if 0xC2 <= lead <= 0xDF else 3 if 0xE0 <= lead <= 0xEF else 4 if 0xF0 <= lead <= 0xF4 else 1
            lowest, highest = {0xE0: (0xA0, 0xBF), 0xED: (0x80, 0x9F), 0xF0: (0x90, 0xBF), 0xF4: (0x80, 0x8F)}.get(lead, (0x80, 0xBF))
            return back if back < wanted and (back == 1 or lowest <= data[1 - back] <= highest) else 0
    return 0


def decode_stream(blocks: Iterable[bytes]) -> Iterator[str]:
    """Text of a stream of bytes; a character cut between blocks comes with the later one.

    Bytes that are no UTF-8 become U+FFFD, as when all are decoded at once.
    """
    held = b""
    for block in blocks:
        block = held + block
        cut = len(block) - unfinished(block)
        held = block[cut:]
        yield block[:cut].decode("utf-8", "replace")
    if held:
        yield held.decode("utf-8", "replace")


def _decoded(batches: Iterable[pa.RecordBatch], ranks: str, ids_column: str) -> Iterator[pa.RecordBatch]:
    token = _tokens(ranks).__getitem__
    for batch in batches:
        texts = []
        for ids in batch.column(ids_column):
            ids = np.frombuffer(ids.as_py() or b"", "<u4")
            blocks = (b"".join(map(token, ids[k : k + DECODE_TOKENS].tolist())) for k in range(0, len(ids), DECODE_TOKENS))
            texts.append("".join(decode_stream(blocks)))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])


def decode(tokens: DataFrame, ranks: str, ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each row's token ids; other columns are kept.

    A column that has this name already is replaced.
    """
    tokens = tokens.drop("decoded")
    return tokens.mapInArrow(lambda batches: _decoded(batches, ranks, ids_column), tokens.select("*", F.lit("").alias("decoded")).schema)


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode and decode every document; report the token count and SHA-256 digests of ids and decoded text.

    Both run in one Python process per task, so an executor holds half as many.
    """
    rows = _id_and_text(docs, "text", "doc_id")
    both = rows.mapInArrow(lambda batches: _decoded(_encoded(batches, ranks, SPLIT_PATTERN), ranks, "ids"), "id long, ids binary, decoded string")
    return both.select(
        F.col("id").alias("doc_id"), F.expr("octet_length(ids) DIV 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of all documents, by the multilingual ranks in ``TOKENIZER_DIR``."""
    return round_trip(load(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
