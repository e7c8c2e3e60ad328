"""Token ids of whole texts, through a cache of the pieces between spaces."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from tokenizers import Tokenizer


class _Pieces(dict):
    """Numbers each new piece and lists it in `new`."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class PieceEncoder:
    """Encodes texts with a `tokenizers` file whose tokens never cross white space.

    Such a tokenizer gives the same ids for a text as for its space-separated
    pieces in turn, and texts repeat their pieces, so a piece is encoded once
    while it stays in the cache. Beyond `max_cached` pieces the less used half
    is forgotten; this changes speed and memory, never ids.
    """

    def __init__(self, path: str, max_cached: int = 600_000):
        self.tokenizer = Tokenizer.from_file(path)
        normalizer = self.tokenizer.normalizer
        self.folds_case = normalizer is not None and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.max_cached = max_cached
        self.pieces = _Pieces()
        self.used = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)
        self.first = np.empty(0, np.int64)
        self.count = np.empty(0, np.int64)

    def _folded(self, text: str) -> str:
        """The text in lower case (A-Z only) if that is how the tokenizer reads it: there are fewer distinct pieces then."""
        if not self.folds_case:
            return text
        folded = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
        return text if any(t in folded for t in self.added) else folded  # added tokens are matched as they are spelt

    def _learn(self) -> None:
        encoded = self.tokenizer.encode_batch_fast(self.pieces.new, add_special_tokens=False)
        self.pieces.new = []
        ids = [e.ids for e in encoded]
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(count) - count])
        self.count = np.concatenate([self.count, count])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, int(count.sum()))])

    def _forget(self) -> None:
        keep = np.sort(np.argsort(-self.used, kind="stable")[:self.max_cached // 2])
        names = list(self.pieces)
        self.pieces = _Pieces()
        self.pieces.update((names[old], new) for new, old in enumerate(keep.tolist()))
        self.ids = self._gather(keep)
        self.used, self.count = self.used[keep] // 2, self.count[keep]
        self.first = np.cumsum(self.count) - self.count

    def _gather(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of the numbered pieces, one after another."""
        count = self.count[numbers]
        ends = np.cumsum(count)
        return self.ids[np.repeat(self.first[numbers] - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)]

    def encode(self, texts: Iterable[str | None], group_chars: int = 2_000_000) -> Iterator[np.ndarray]:
        """Yields the ids of each text in order; a null text has none. Texts are taken in groups of `group_chars`."""
        group, chars = [], 0
        for text in texts:
            split = self._folded(text or "").replace("\n", " ").split(" ")
            group.append(np.fromiter(map(self.pieces.__getitem__, split), np.int64, len(split)))
            chars += len(text or "")
            if chars >= group_chars:
                yield from self._ids(group)
                group, chars = [], 0
        if group:
            yield from self._ids(group)

    def _ids(self, group: list[np.ndarray]) -> list[np.ndarray]:
        if self.pieces.new:
            self._learn()
        numbers = np.concatenate(group)
        used = np.bincount(numbers, minlength=len(self.pieces))
        used[:len(self.used)] += self.used
        self.used = used
        words = np.cumsum([len(n) for n in group])
        ends = np.cumsum(self.count[numbers])[words - 1]
        texts = np.split(self._gather(numbers), ends[:-1])
        if len(self.pieces) > self.max_cached:
            self._forget()
        return texts


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks that a Python worker runs in turn, so its cache stays warm."""
    return PieceEncoder(path)
