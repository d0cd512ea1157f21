"""Token ids of whole texts, with every frequent word encoded once.

A tokenizer spends most of its time on merging the letters of each word, and
most words of a corpus have been seen before. Both classes here cut texts where
the tokenizer never joins anything, keep the ids of the parts, and encode new
parts many at a time.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from clickstack.llm.text import text_blocks

#: Parts of texts kept by each Python worker; later ones are encoded where they occur.
CACHED_WORDS = 400_000
#: Longer parts are hardly ever seen again.
LONGEST_KEPT = 40
#: Texts encoded together, in bytes.
BLOCK_BYTES = 1 << 22
#: How tokenizers of whole words split texts: a letter and a sign after it are always apart, but for apostrophes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: A byte that no valid text has.
NO_TEXT = 0xFF

_CODES = np.arange(256)
_CAPITAL = (_CODES >= 65) & (_CODES <= 90)
_LETTER = _CAPITAL | (_CODES >= 97) & (_CODES <= 122)
_SIGN = (_CODES > 32) & (_CODES < 127) & ~_LETTER & ~((_CODES >= 48) & (_CODES <= 57)) & (_CODES != ord("'"))


class KnownIds(dict):
    """Ids of parts of texts, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.passing: list[str] = []

    def encoded(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, as the tokenizer gives them."""
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def coded(self, new: list[str]) -> Iterator[bytes]:
        """Ids of each of the parts."""
        raise NotImplementedError

    def learn(self, words: Iterable[str]) -> None:
        """Encode the parts not known yet, and forget those that only the texts before needed."""
        for word in self.passing:
            del self[word]
        new = [w for w in words if w not in self]
        room = max(0, CACHED_WORDS - len(self))
        self.update(zip(new, self.coded(new), strict=True))
        self.passing = [w for k, w in enumerate(new) if k >= room or len(w) > LONGEST_KEPT]


def mark_signs(offsets: np.ndarray, data: np.ndarray, mark: int) -> tuple[np.ndarray, np.ndarray]:
    """Put the byte ``mark`` between an ASCII letter and a sign after it, so that ``word`` and ``word,`` share a part.

    Takes and returns the texts' offsets and their bytes.
    """
    apart = _LETTER[data[:-1]] & _SIGN[data[1:]]
    apart[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
    cuts = np.flatnonzero(apart) + 1
    return offsets + np.searchsorted(cuts, offsets), np.insert(data, cuts, mark)


class ByteLevelIds(KnownIds):
    """For byte-level tokenizers that split texts into words with one space before them.

    Such a tokenizer always cuts between a character and a single space or
    newline after it, if no white space follows. Texts with other white space
    beside a space or newline are encoded whole.
    """

    GLUED = bytes([NO_TEXT])

    def __init__(self, path: str):
        super().__init__(path)
        self.newline = self.encoded(["\n"])[0][0]

    def coded(self, new: list[bytes]) -> Iterator[bytes]:
        """A part is what follows a space, a newline with what follows it, or ``GLUED`` with signs that follow a letter.

        Encoded together, all parts start with a newline, whose id tells where
        each begins. Parts with white space at an end get None.
        """
        words = [(w if w[:1] == b"\n" else b"\n" + w[1:] if w[:1] == self.GLUED else b"\n " + w).decode("utf-8", "replace") for w in new]
        # A newline, for most parts a space, and then no white space at either end.
        plain = [k for k, w in enumerate(words) if len(w) > 1 and not (w[-1].isspace() or w[1 + (w[1] == " ")].isspace())]
        found: list[bytes | None] = [None] * len(new)
        groups = [plain[k : k + 1000] for k in range(0, len(plain), 1000)]
        for group, ids in zip(groups, self.encoded(["".join([words[k] for k in g]) for g in groups]), strict=True):
            starts, raw = (4 * np.append(np.flatnonzero(ids == self.newline), len(ids))).tolist(), ids.tobytes()
            for k, a, b in zip(group, starts[:-1], starts[1:], strict=True):
                found[k] = raw[a if new[k][0] == 10 else a + 4 : b]
        return iter(found)

    def encode(self, column: pa.Array) -> Iterator[bytes]:
        """Ids of each text of a binary column; a null is an empty text."""
        for _, offsets, data in text_blocks(column, BLOCK_BYTES):
            if (data == NO_TEXT).any():  # not UTF-8; another byte that never is gives the same ids
                data = np.where(data == NO_TEXT, np.uint8(NO_TEXT - 1), data)
            offsets, data = mark_signs(offsets, data, NO_TEXT)
            data = data.tobytes()
            texts = [data[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            parts = [(b"\n" + t).replace(self.GLUED, b" " + self.GLUED).replace(b"\n", b" \n").split(b" ")[1:] for t in texts]
            self.learn(set().union(*parts))
            for text, words in zip(texts, parts, strict=True):
                try:
                    yield b"".join(map(self.__getitem__, words))[4:]
                except TypeError:  # a part without ids
                    yield self.encoded([text.replace(self.GLUED, b"").decode("utf-8", "replace")])[0].tobytes()


class SpacedIds(KnownIds):
    """For tokenizers that drop white space and never join anything across it; parts are words in UTF-8."""

    MARK = "~"

    def __init__(self, path: str):
        super().__init__(path)
        self.mark = self.encoded([self.MARK])[0][-1]
        normalizer, splitter = (json.loads(part.__getstate__()) if part else {} for part in (self.tokenizer.normalizer, self.tokenizer.pre_tokenizer))
        self.lowers = [n["type"] for n in normalizer.get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
        self.parts_signs = {"Regex": WORD_PATTERN} in [p.get("pattern") for p in splitter.get("pretokenizers", [])[:1]]

    def words(self, offsets: np.ndarray, data: np.ndarray) -> list[list[bytes]]:
        """The parts of each text, written alike where the tokenizer makes no difference.

        A capital before a byte beyond ASCII stays, since an accent may join it.
        """
        if self.lowers:
            data = data + np.uint8(32) * (_CAPITAL[data] & np.append(data[1:] < 128, True)[: len(data)])
        if self.parts_signs:
            offsets, data = mark_signs(offsets, data, ord(" "))
        data = data.tobytes()
        return [data[a:b].split() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]

    def coded(self, new: list[bytes]) -> Iterator[bytes]:
        """Words are encoded together with a mark between them; those that hold the mark themselves alone."""
        texts = [w.decode("utf-8", "replace") for w in new]
        plain = [t for t in texts if self.MARK not in t]
        marked = list(dict.fromkeys(t for t in texts if self.MARK in t))
        found = {t: ids.tobytes() for t, ids in zip(marked, self.encoded(marked), strict=True)}
        groups = [plain[k : k + 1000] for k in range(0, len(plain), 1000)]
        for group, ids in zip(groups, self.encoded([f" {self.MARK} ".join(g) for g in groups]), strict=True):
            ends, raw = [-1, *np.flatnonzero(ids == self.mark).tolist(), len(ids)], ids.tobytes()
            found.update((t, raw[4 * a + 4 : 4 * b]) for t, a, b in zip(group, ends[:-1], ends[1:], strict=True))
        return map(found.__getitem__, texts)
