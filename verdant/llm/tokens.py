"""Exact, cached encoding of whole texts with a public tokenizer file.

A byte-pair tokenizer never merges across a single space that stands between
two non-space characters, so a text can be encoded unit by unit (a space and
what follows it up to the next space) and the results joined. Units repeat a
lot, so each worker keeps the encodings of the units it has seen. Texts with a
unit for which the rule doesn't hold (runs of white space) are encoded whole.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

UNITS_KEPT = 700_000  # a worker forgets its units beyond this, which bounds its memory
CHUNK_CHARS = 2_000_000  # characters of text encoded at a time


# Byte-level vocabularies write each byte as a printable character: itself where it is one, else the next from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {b: 256 + k for k, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}


def _bytes_as_text(word: str) -> str:
    return word if word.isascii() else word.encode().decode("latin-1").translate(_BYTES)


def _plain(word: str) -> bool:
    """Latin letters up to U+012F only: their case and composition are the same for all libraries."""
    return word.isalpha() and (word.isascii() or max(word) < "\u0130")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def chunks(texts: Iterable[str | None], chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Lists of texts (null becomes empty) with about ``chars`` characters each."""
    held: list[str] = []
    size = 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held


class Encoder:
    """Encodes texts to ids, as little-endian unsigned 32-bit integers.

    With ``spans`` each token comes as ``(start, end)``, two such integers with
    its character span in the text, in place of its id.
    """

    def __init__(self, path: str, spans: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.spans = spans
        self.units: dict[str, bytes | None] = {}
        self.marks = {x: self.whole("a" + x)[len(self.whole("a")):] for x in ",."}
        self.form = next((form for form in (("\u0120", str), ("", str), ("", str.lower)) if self._fits(form)), None)

    def _fits(self, form) -> bool:
        """Whether the model alone encodes plain words right when they are written in this form."""
        words = ["Probe", "THE", "unrelated", "xqzjv", "\u00c9t\u00e9", "stra\u00dfe", "\u00e0\u00c0\u012e"]
        return all([t.id for t in self._tokens(w, form)] == self.tokenizer.encode(" " + w, add_special_tokens=False).ids
                   for w in words)

    def _tokens(self, word: str, form) -> list:
        before, case = form
        return self.tokenizer.model.tokenize(before + _bytes_as_text(case(word)))

    def _word(self, word: str) -> bytes:
        """A space and a plain word, by the model alone, which is faster."""
        tokens = self._tokens(word, self.form)
        if not self.spans:
            return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        at, flat = 0, []
        for size in (len(t.value) for t in tokens):
            flat += (at, at + size)
            at += size
        return struct.pack(f"<{len(flat)}I", *flat)

    def _pack(self, encoding) -> bytes:
        flat = [x for span in encoding.offsets for x in span] if self.spans else encoding.ids
        return struct.pack(f"<{len(flat)}I", *flat)

    def _learn(self, split: list[list[str]]) -> None:
        if len(self.units) > UNITS_KEPT:
            self.units.clear()
        wanted: set[str] = set()
        for pieces in split:
            wanted.update(pieces)
        new = [x for x in wanted if x not in self.units]
        safe = [x for x in new if x and not x[0].isspace() and not x[-1].isspace()]
        self.units.update(dict.fromkeys(new))
        if self.form and (not self.spans or self.form[0]):
            for x in safe:
                if x.isascii() and x.isalpha() if self.spans else _plain(x):
                    self.units[x] = self._word(x)
            safe = [x for x in safe if self.units[x] is None]
            if not self.spans:  # a comma or full stop after a word is a token of its own
                for x in safe:
                    if x[-1] in ",." and _plain(x[:-1]):
                        self.units[x] = (self.units.get(x[:-1]) or self._word(x[:-1])) + self.marks[x[-1]]
                safe = [x for x in safe if self.units[x] is None]
        encoded = self.tokenizer.encode_batch([" " + x for x in safe], add_special_tokens=False)
        for unit, encoding in zip(safe, encoded, strict=True):
            self.units[unit] = self._pack(encoding)

    def whole(self, text: str) -> bytes:
        """The encoding of one text without the cache."""
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False))

    def encode(self, texts: list[str]) -> list[bytes]:
        """One packed encoding for each text."""
        split = [text.split(" ") for text in texts]
        self._learn([pieces[1:] for pieces in split])
        out = []
        for text, pieces in zip(texts, split, strict=True):
            packed = [self.units[x] for x in pieces[1:]]
            first = pieces[0]
            if None in packed or (packed and (not first or first[-1].isspace())):
                out.append(self.whole(text))
            elif self.spans:
                out.append(self._joined(pieces, [self.whole(first), *packed]))
            else:
                out.append(self.whole(first) + b"".join(packed))
        return out

    @staticmethod
    def _joined(pieces: list[str], packed: list[bytes]) -> bytes:
        import numpy as np

        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
        begin = np.cumsum(lengths) - lengths - 1  # a unit starts at the space before its piece
        begin[0] = 0
        return (np.frombuffer(b"".join(packed), "<u4") + np.repeat(begin, sizes)).astype("<u4").tobytes()


@lru_cache(maxsize=2)
def encoder(path: str, spans: bool = False) -> Encoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return Encoder(path, spans)
