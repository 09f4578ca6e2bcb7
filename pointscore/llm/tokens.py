"""Whole documents to token ids, word by word, with a bounded memory of encoded words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np

#: Bytes that a layer of remembered words may take, and what an entry takes besides its text and ids.
MOST_BYTES = 300_000_000
ENTRY_BYTES = 230
CHARS_AT_ONCE = 2_000_000


class RememberedWords:
    """Encodes texts whose words are encoded independently of each other.

    ``split`` cuts a text into words and ``encode``, a function or a further layer, turns a list of
    new words into packed little-endian 32-bit ids. A task's words repeat a lot, so each is encoded
    once; at MOST_BYTES the memory starts afresh. Leaving the ``with`` block that a task works in frees it.
    """

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], Iterable[bytes]] | RememberedWords):
        self.inner = encode if isinstance(encode, RememberedWords) else None
        self.split, self.encode, self.known, self.size = split, self.inner.at_once if self.inner else encode, {}, 0

    def __enter__(self) -> RememberedWords:
        return self

    def __exit__(self, *error: object) -> None:
        self.forget()
        if self.inner:
            self.inner.forget()

    def forget(self) -> None:
        self.known, self.size = {}, 0

    def ids(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The packed ids of each text."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size >= CHARS_AT_ONCE:
                yield from self.at_once(waiting)
                waiting, size = [], 0
        yield from self.at_once(waiting)

    def at_once(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each of a few texts, whose new words are encoded together."""
        if self.size > MOST_BYTES:
            self.forget()
        known, documents = self.known, list(map(self.split, texts))
        new = [w for w in set().union(*documents) if w not in known]
        ids = list(self.encode(new))
        known.update(zip(new, ids))
        self.size += ENTRY_BYTES * len(new) + sum(map(len, new)) + sum(map(len, ids))
        return [known[words[0]] if len(words) == 1 else b"".join(map(known.__getitem__, words)) for words in documents]


def unpack(ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, "<u4")
