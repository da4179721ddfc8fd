"""Ids of public tokenizers, worked out once per distinct piece of text.

A tokenizer never joins characters across the places where it splits a text
first.  So a text is cut there, each distinct piece is encoded once and kept
in a bounded cache, and the ids of a text are those of its pieces in a row.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np

# White space as Unicode defines it.  Python's own \s also has U+001C..U+001F.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[^{SPACE}]+")
# A word takes one blank before it along; other white space stands alone.
SPACED = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
WHOLE = re.compile(r"(?s).+")
SEPARATORS = re.compile("[\x1c-\x1f]")

PROBES = ("ab cd", " ab", "ab  cd, 12", "ab\ncd\n\n ef ", "\tab", "it's  l'eau\u3000x")

# Pieces kept by one Python worker before it starts afresh.
CACHE_SIZE = 1_000_000


def load(path: str) -> tuple[str, bytes]:
    """A tokenizer's file as (kind, content), small enough to send to each executor."""
    with open(path, "rb") as file:
        return os.path.splitext(path)[1], file.read()


@lru_cache(maxsize=2)
def encoder(kind: str, content: bytes) -> Encoder:
    """The encoder of a tokenizer file, kept by a Python worker from task to task."""
    return Encoder(kind, content)


class Encoder:
    """Ids of texts by a tokenizer file of kind .json (tokenizers) or .model (sentencepiece)."""

    def __init__(self, kind: str, content: bytes):
        self._ends: np.ndarray | None = None
        if kind == ".model":
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self._encode: Callable[[list[str]], Iterable[list[int]]] = lambda texts: model.encode(texts, num_threads=1)
        elif kind == ".json":
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            import tokenizers

            tokenizer = tokenizers.Tokenizer.from_str(content.decode("utf-8"))
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = lambda texts: (
                e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            )
            end = json.loads(content)["model"].get("end_of_word_suffix")
            if end:
                # Whether an id ends a word; ids without a name don't.
                names = tokenizer.get_vocab()
                self._ends = np.zeros(max(names.values()) + 1, bool)
                self._ends[[i for name, i in names.items() if name.endswith(end)]] = True
        else:
            raise ValueError(f"unknown kind of tokenizer file: {kind!r}")
        self._ids: dict[str, bytes] = {}
        self._pieces = next(p for p in (WORDS, SPACED, WHOLE) if p is WHOLE or self._splits_at(p))

    def _splits_at(self, pattern: re.Pattern) -> bool:
        """Whether the ids of the probe texts are those of their pieces in a row."""
        return all(
            [i for ids in self._encode(pattern.findall(text)) for i in ids] == next(iter(self._encode([text])))
            for text in PROBES
        )

    def pieces(self, text: str) -> list[str]:
        if self._pieces is WORDS and not SEPARATORS.search(text):
            return text.split()
        return self._pieces.findall(text)

    def encode(self, pieces: list[str]) -> list[np.ndarray]:
        """The ids of each piece, without the cache.

        Where ids tell the end of a word, pieces of letters alone are encoded
        many at a time, which is faster.
        """
        out: list[np.ndarray | None] = [None] * len(pieces)
        if self._ends is not None and self._pieces is WORDS:
            words = [i for i, piece in enumerate(pieces) if piece.isalpha()]
            for at in range(0, len(words), 1000):
                part = words[at : at + 1000]
                ids = np.array(next(iter(self._encode([" ".join(pieces[i] for i in part)]))), "<u4")
                ends = np.flatnonzero(self._ends[ids]) + 1
                if len(ends) == len(part):
                    for i, a, b in zip(part, [0, *ends[:-1].tolist()], ends.tolist()):
                        out[i] = ids[a:b]
        left = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(left, self._encode([pieces[i] for i in left])):
            out[i] = np.array(ids, "<u4")
        return out

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit numbers."""
        split = [self.pieces(text) for text in texts]
        if len(self._ids) > CACHE_SIZE:
            self._ids.clear()
        new = list(set().union(*split).difference(self._ids))
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            self._ids.update((piece, ids.tobytes()) for piece, ids in zip(part, self.encode(part)))
        return [np.frombuffer(b"".join(map(self._ids.__getitem__, pieces)), "<u4") for pieces in split]
