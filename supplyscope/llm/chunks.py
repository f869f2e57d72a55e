"""Token ids of whole texts through a memo of their chunks.

A chunk is a run of white space with the characters up to the next white
space.  Byte-level BPE never lets a token that holds other characters end in
white space, so the tokens of a text are those of its chunks in order, and a
chunk that was met before needs no second encoding.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np

#: The characters with the Unicode property White_Space, as a regex class.
SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
CHUNK = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")


def slices(texts: list[str | None], max_chars: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about ``max_chars`` characters, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text or "") > max_chars:
            yield start, i
            start, size = i, 0
        size += len(text or "")
    if start < len(texts):
        yield start, len(texts)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]``, joined."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


class ChunkMemo:
    """Ids per chunk; ``encode`` gives the ids of new chunks and how many each has.

    The first ``limit`` chunks stay known; those beyond it are encoded for the
    texts at hand and then forgotten, so memory is bounded and results do not
    depend on the limit.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 400_000):
        self.encode, self.limit = encode, limit
        self.index: defaultdict[str, int] = defaultdict()
        self.index.default_factory = self.index.__len__
        self.ids, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64)

    def texts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, joined, and the number of ids of each; a null text has none."""
        index, known = self.index, len(self.index)
        found = [list(map(index.__getitem__, CHUNK.findall(text))) if text else [] for text in texts]
        ids, lengths = self.ids, self.lengths
        if len(index) > known:
            new = list(index)[known:] if known == 0 else [c for c, _ in zip(reversed(index), range(len(index) - known))][::-1]
            more, counts = self.encode(new)
            ids, lengths = np.concatenate([ids, more]), np.concatenate([lengths, counts])
            if len(index) > self.limit:
                for chunk in new:
                    del index[chunk]
            else:
                self.ids, self.lengths = ids, lengths
        starts = np.cumsum(lengths) - lengths
        counts = np.fromiter(map(len, found), np.int64, len(found))
        at = np.fromiter((i for one in found for i in one), np.int64, int(counts.sum()))
        sizes = lengths[at]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ends = np.cumsum(counts)
        return gather(ids, starts[at], sizes), before[ends] - before[ends - counts]
