"""Cutting text into the pieces that a byte-pair tokenizer encodes one by one.

Byte-level vocabularies cut at contractions ('s 't 're 've 'm 'll 'd), runs of
letters, of numbers, of other signs (each with one space before it, if there is
one) and runs of white space.  The cuts are found for many texts at once, from the
class of each character and of its neighbours.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from statlake.llm.words import power_tables, mix

_LETTER, _NUMBER, _WHITE, _SPECIAL = 1, 2, 3, 4  # any other sign is 0


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    table = np.zeros(0x110000, dtype=np.uint8)
    points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])  # all but surrogates
    everything = points.astype("<u4").tobytes().decode("utf-32-le")
    for value, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_WHITE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, everything):
            table[points[run.start():run.end()]] = value
    return table


@lru_cache(maxsize=1)
def _point_keys() -> np.ndarray:
    return mix(np.arange(1, 0x110001, dtype=np.uint64))


@dataclass
class Pieces:
    """Pieces of consecutive texts; those of text ``i`` are ``first[i]:first[i + 1]``."""

    text: str
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    key: np.ndarray

    def distinct(self) -> tuple[list[str], np.ndarray]:
        """Every different piece once, and for each position the number of its piece."""
        _, at, which = np.unique(self.key, return_index=True, return_inverse=True)
        text = self.text
        return [text[s:e] for s, e in zip(self.start[at].tolist(), self.end[at].tolist(), strict=True)], which


def special_tokens(definition: str) -> dict[str, int]:
    """Strings that are always one token, with their ids."""
    return {x["content"]: x["id"] for x in json.loads(definition)["added_tokens"]}


def cut_pieces(texts: pa.Array, special: dict[str, int]) -> Pieces:
    """Cut the texts of an Arrow column into pieces; a null text has none.

    Special tokens inside a text are pieces of their own, as the tokenizers
    library treats them by default.
    """
    parts = [x or "" for x in texts.to_pylist()]
    text = "".join(parts)
    bounds = np.cumsum([0, *map(len, parts)])
    n = len(text)
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    kind = np.zeros(n + 1, dtype=np.uint8)
    kind[:n] = _classes()[points]
    edge = np.zeros(n + 1, dtype=bool)
    edge[bounds] = True
    if any(s in text for s in special):
        for i, part in enumerate(parts):
            for found in regex.finditer("|".join(map(regex.escape, special)), part):
                s, e = bounds[i] + found.start(), bounds[i] + found.end()
                kind[s:e] = _SPECIAL
                edge[[s, e]] = True

    starts = edge.copy()
    starts[1:] |= kind[1:] != kind[:-1]
    # the last white space before other text stands alone, or joins that text if it is a plain space
    last = np.flatnonzero((kind[:-1] == _WHITE) & (kind[1:] != _WHITE) & ~edge[1:])
    starts[last] = True
    starts[last[points[last] == 0x20] + 1] = False
    # an apostrophe between other text and one of the seven endings
    mark = np.flatnonzero(points == 0x27)
    mark = mark[starts[mark] & (kind[mark + 1] == _LETTER) & ~edge[mark + 1]]
    if len(mark):
        padded = np.append(points, [0, 0, 0]).astype(np.uint32)
        one, two = padded[mark + 1], np.where(edge[np.minimum(mark + 2, n)], 0, padded[mark + 2])
        pair = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        length = np.where(pair, 2, np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0))
        mark, length = mark[length > 0], length[length > 0]
        starts[mark + 1] = False
        starts[mark + 1 + length] = True

    starts[n] = True
    cuts = np.flatnonzero(starts)
    start, end = cuts[:-1], cuts[1:]
    up, down = power_tables(n)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_point_keys()[points] * up[:n], out=total[1:])
    return Pieces(text, start, end, np.searchsorted(start, bounds), mix((total[end] - total[start]) * down[start]))


def read_definition(path: str) -> str:
    """The text of a tokenizer file, read where the job is written and sent along with it (under 2 MB)."""
    with open(path, encoding="utf-8") as f:
        return f.read()
