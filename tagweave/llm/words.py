"""Fast work on the words of texts inside Spark's Python tasks.

A corpus repeats its words, so what is known of a word is computed once per
task and looked up afterwards: texts become arrays of word numbers, and
statistics of a whole text become array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Words, and bytes of them, remembered before a task forgets them all and starts anew.
REMEMBERED_WORDS, REMEMBERED_BYTES = 600_000, 16 << 20


class WordNumbers(dict):
    """Numbers words in the order in which they first appear."""

    def __init__(self) -> None:
        super().__init__()
        self.added: list[bytes] = []

    def __missing__(self, word: bytes) -> bytes:
        number = self[word] = len(self).to_bytes(4, "little")
        self.added.append(word)
        return number


class WordTable:
    """Rows of numbers known of each word, computed once by ``describe``.

    ``describe`` takes a list of words in UTF-8 and returns an array with one
    row per word.  If it keeps something of its own for each word, it has a
    method ``forget``, which is called when the table starts anew.
    """

    def __init__(self, describe: Callable[[list[bytes]], np.ndarray]) -> None:
        self.describe = describe
        self.forget()

    def forget(self) -> None:
        getattr(self.describe, "forget", lambda: None)()
        self.numbers = WordNumbers()
        self.size = self.size_in_bytes = 0
        self.rows: np.ndarray | None = None

    def look_up(self, texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """The numbers of each text's words, split at ASCII white space, and the table of rows.

        Numbers stay valid until the next call.  New words of all texts are
        described together.
        """
        if len(self.numbers) > REMEMBERED_WORDS or self.size_in_bytes > REMEMBERED_BYTES:
            self.forget()
        number = self.numbers.__getitem__
        found = [np.frombuffer(b"".join(map(number, text.encode().split())), dtype=np.uint32) for text in texts]
        if self.numbers.added or self.rows is None:
            new = self.describe(self.numbers.added)
            self.size_in_bytes += sum(map(len, self.numbers.added))
            if self.rows is None:
                self.rows = np.zeros((1024, *new.shape[1:]), dtype=new.dtype)
            while len(self.rows) < self.size + len(new):
                self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
            self.rows[self.size:self.size + len(new)] = new
            self.size += len(new)
            self.numbers.added = []
        return found, self.rows


def repeated_ngram_words(numbers: np.ndarray, n: int) -> int:
    """How many words lie in an ``n``-word window that occurs twice or more."""
    if len(numbers) <= n:
        return 0
    windows = mixed_windows(numbers.astype(np.uint64) + np.uint64(1), n)
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    repeated = np.zeros(len(windows) + 1, dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    # A word is covered if one of the n windows that hold it is repeated.
    edges = np.zeros(len(numbers) + 1, dtype=np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + n, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def mixed_windows(values: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every window of ``n`` neighbouring values."""
    size = len(values) - n + 1
    mixed = np.zeros(size, dtype=np.uint64)
    for i in range(n):
        mixed += values[i:i + size]
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


#: Characters of text that a task works on at once, if no single text has more.
CHARS_AT_ONCE = 1 << 20


def texts_of(batch: pa.RecordBatch, column: str = "text") -> Iterator[list[str]]:
    """The batch's texts in order, a few at a time; null ones are empty."""
    few, size = [], 0
    for value in batch.column(batch.schema.get_field_index(column)):
        few.append(value.as_py() or "")
        size += len(few[-1])
        if size >= CHARS_AT_ONCE:
            yield few
            few, size = [], 0
    if few:
        yield few


def with_columns(batch: pa.RecordBatch, columns: Iterable[tuple[str, pa.Array]]) -> pa.RecordBatch:
    """The batch with more columns behind its own."""
    names, arrays = list(batch.schema.names), list(batch.columns)
    for name, array in columns:
        names.append(name)
        arrays.append(array)
    return pa.RecordBatch.from_arrays(arrays, names=names)


class WordHashes:
    """Hashes every word of a text at once, from running sums over its bytes.

    A word's hash is the sum of a random number for each byte, times a power
    that grows with the place; it is read off the running sum at the word's
    ends and brought back to place 0.
    """

    FACTOR = 0x5851F42D4C957F2D

    def __init__(self) -> None:
        self.numbers = np.random.default_rng(1).integers(0, 2**64, 256, dtype=np.uint64)
        self.white = np.zeros(257, dtype=bool)
        self.white[[32, *range(9, 14)]] = True
        self.grow(1 << 16)

    def grow(self, size: int) -> None:
        def powers(factor: int) -> np.ndarray:
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            return np.cumprod(steps, dtype=np.uint64)

        self.up, self.down = powers(self.FACTOR), powers(pow(self.FACTOR, -1, 2**64))

    def __call__(self, text: bytes) -> np.ndarray:
        """One hash per word; a long text is hashed in parts that end at white space."""
        parts, at = [], 0
        while at < len(text):
            end = min(at + CHARS_AT_ONCE, len(text))
            while end < len(text) and not self.white[text[end]]:
                end += 1
            parts.append(self.part(np.frombuffer(text, dtype=np.uint8, count=end - at, offset=at)))
            at = end
        return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)

    def part(self, data: np.ndarray) -> np.ndarray:
        if len(data) > len(self.up):
            self.grow(1 << len(data).bit_length())
        edges = np.flatnonzero(np.diff(self.white[data], prepend=True, append=True))
        start, end = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.numbers[data] * self.up[:len(data)], out=sums[1:])
        return (sums[end] - sums[start]) * self.down[start]
