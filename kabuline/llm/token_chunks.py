"""Encode texts by encoding each distinct stretch between spaces once.

Byte-level BPE splits a text into pieces before merging, and a single space
between two characters that aren't white space always begins a piece.  So the
stretches between such spaces can be encoded apart, and most repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_CHARS = 8_000_000
LONGEST_CACHED = 48


def apart(stretch: str) -> bool:
    """Whether text between two spaces neither begins nor ends in white space."""
    return stretch != "" and not stretch[0].isspace() and not stretch[-1].isspace()


def stretches(text: str) -> list[str]:
    """``text`` cut before each single space between characters that aren't
    white space."""
    first, *rest = text.split(" ")
    out = [first]
    for part in rest:
        if out[-1] and not out[-1][-1].isspace() and part and not part[0].isspace():
            out.append(" " + part)
        else:
            out[-1] += " " + part
    return out


class ChunkEncoder:
    """Maps texts to the bytes of their ids, four for each.

    ``encode`` does so for a list of strings.  It sees a short stretch once for
    as long as the cache holds it; the cache is emptied when its strings reach
    ``cached_chars``."""

    def __init__(self, encode: Callable[[Sequence[str]], list[bytes]], cached_chars: int = CACHED_CHARS):
        self.encode = encode
        self.cached_chars = cached_chars
        self.known: dict[str, bytes] = {}
        self.chars = 0

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; of none for a null."""
        if not len(texts):
            return []
        if self.chars > self.cached_chars:
            self.known, self.chars = {}, 0
        split = pc.split_pattern(pc.fill_null(texts, ""), " ")
        ends = split.offsets.to_numpy()[1:].astype(np.int64)
        heads = np.concatenate([[0], ends[:-1]])
        coded = split.flatten().dictionary_encode()
        number, strings = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()

        inner = np.ones(len(number), bool)
        inner[heads] = False
        follows = np.zeros(len(strings), bool)
        follows[number[inner]] = True
        ids, broken = self._ids_after_space(strings, follows)
        first = [strings[i] for i in number[heads]]
        several = ends - heads > 1
        whole = np.logical_or.reduceat(broken[number] & inner, heads)
        whole |= several & ~np.array([x != "" and not x[-1].isspace() for x in first])

        number[heads] = len(ids) + np.arange(len(first))
        ids += self.encode(first)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begins = np.cumsum(sizes) - sizes
        taken = sizes[number]
        upto = np.cumsum(taken)
        places = np.repeat(begins[number] - (upto - taken), taken) + np.arange(upto[-1])
        data = np.frombuffer(b"".join(ids), "<u4")[places].tobytes()
        cuts = [0, *(4 * upto[ends - 1]).tolist()]
        out = [data[a:b] for a, b in zip(cuts, cuts[1:])]
        for i in np.flatnonzero(whole):
            out[i] = b"".join(self.encode(stretches(texts[i].as_py())))
        return out

    def _ids_after_space(self, strings: list[str], wanted: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """The ids of a space and each wanted string, and which of them can't
        be encoded apart from their neighbours."""
        known = self.known
        ids = [known.get(s, b"") for s in strings]
        new = [i for i, (x, on) in enumerate(zip(ids, wanted.tolist())) if on and not x]
        broken = np.zeros(len(strings), bool)
        broken[[i for i in new if not apart(strings[i])]] = True
        new = [i for i in new if not broken[i]]
        for i, found in zip(new, self.encode([" " + strings[i] for i in new])):
            ids[i] = found
            if len(strings[i]) <= LONGEST_CACHED:
                known[strings[i]] = found
                self.chars += len(strings[i])
        return ids, broken
