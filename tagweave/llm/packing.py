"""Packing tokenised documents into sequences of fixed capacity.

Sequences are planned on the counts of piece lengths alone, of which there
are never more than the capacity.  Minimum bin slack fills one sequence at a
time: of all combinations of the lengths left, it takes the fullest that fits.
Equal sequences are planned at once, and pieces then take their places by
their number among the pieces of their length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import number_rows, read_table, staged
from .words import texts_of

#: Parts of texts whose tokens a task remembers before it forgets them all, and
#: the length up to which it remembers one: languages without spaces have long
#: parts, which hardly ever come again.
REMEMBERED_PARTS, LONGEST_PART = 1_000_000, 64
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class PartIds(dict):
    """Token ids, as little-endian 32-bit numbers, of texts without a space.

    The vocabulary ignores white space and case, and splits letters from
    punctuation before it looks for tokens.  A word and the marks behind it
    are therefore looked up on their own, which meets far fewer new words.
    """

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(vocabulary)
        # The vocabulary stores each byte as a printable character: itself, or one from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = (byte for byte in range(256) if byte not in plain)
        self.stored = {byte: 256 + i for i, byte in enumerate(others)}

    def __missing__(self, part: str) -> bytes:
        word = part.rstrip(PUNCTUATION)
        if part and (not word or (word.isalpha() and max(word) < "Ā")):
            if word and word != part:
                ids = self[word] + self[part[len(word):]]
            elif (lower := word.lower()) != word:
                ids = self[lower]
            elif "<|" in part:
                ids = self.encoded(part)
            else:
                stored = part.encode().decode("latin-1").translate(self.stored)
                ids = np.array([token.id for token in self.tokenizer.model.tokenize(stored)], dtype="<u4").tobytes()
        else:
            ids = self.encoded(part)
        if len(part) <= LONGEST_PART:
            self[part] = ids
        return ids

    def encoded(self, part: str) -> bytes:
        return np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def of(self, text: str) -> bytes:
        if len(self) > REMEMBERED_PARTS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split(" ")))


def token_pieces(docs: DataFrame, capacity: int, end_id: int, vocabulary: str) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document's tokens, ``end_id`` behind them.

    Only documents longer than ``capacity`` have more than one piece.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = PartIds(vocabulary)
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(chain.from_iterable(texts_of(batch))):
                ids = parts.of(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    some = ids[at:at + 4 * capacity]
                    rows.append(row)
                    found.append((piece, at // 4, len(some) // 4, zlib.crc32(some)))
            columns = list(zip(*found, strict=True)) or [[]] * 4
            types = pa.int32(), pa.int64(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns, types)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def fullest_combination(available: dict[int, int], room: int) -> Counter[int]:
    """The lengths, each at most as often as it is available, with the greatest sum within ``room``.

    Sums that can be reached are the bits of a number; adding a length shifts
    it.  Longer lengths are tried first, and the search ends once the room can
    be filled.
    """
    reached, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((n for n in available if n <= room), reverse=True):
        left, copies = min(available[length], room // length), 1
        # Taking 1, 2, 4, ... copies at once reaches every number of them.
        while left and not reached >> room & 1:
            copies = min(copies, left)
            steps.append((length, copies, reached))
            reached |= reached << (length * copies) & mask
            left -= copies
            copies *= 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, Counter()
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += copies
            total -= length * copies
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where pieces of each length go: one row for each length of each kind of sequence.

    ``counts`` says how many pieces have each length.  Row ``length, first,
    copies, sequence, offset``: from number ``first`` on, every ``copies``
    pieces of that length share a sequence, from ``sequence`` on, and lie
    behind each other from ``offset`` on.  Each sequence starts with the
    longest piece left and the fullest combination that fits beside it.
    """
    left, placed, sequence, rows = {n: c for n, c in counts.items() if c}, Counter(), 0, []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest_combination(left, capacity - longest)
        left[longest] += 1
        chosen[longest] += 1
        times = min(left[length] // copies for length, copies in chosen.items())
        offset = 0
        for length, copies in chosen.items():
            rows.append((length, placed[length], copies, sequence, offset))
            offset += length * copies
            placed[length] += copies * times
            left[length] -= copies * times
            if not left[length]:
                del left[length]
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "copies", "sequence", "offset"]).astype("int64")


def pack_documents(docs: DataFrame, capacity: int = 4096, end_id: int = 1, vocabulary: str | None = None) -> DataFrame:
    """Every document's pieces with their sequence and place there.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``;
    no sequence holds more than ``capacity`` tokens.  ``vocabulary`` is a
    tokeniser file that every executor can open; by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.  A null text
    counts as an empty one and takes one token.  Rows with a null or repeated
    ``doc_id`` are packed like others, other columns are ignored, and an empty
    table gives an empty result.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = staged(token_pieces(docs, capacity, end_id, path), "token-pieces")
    plan = plan_sequences({row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}, capacity)
    by_length = {length: rows.to_numpy()[:, 1:].T for length, rows in plan.groupby("length")}
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = (batch.column(i).to_numpy() for i in (3, 5))
            sequences, offsets = np.zeros((2, batch.num_rows), dtype=np.int64)
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                first, copies, sequence, offset = by_length[length]
                row = np.searchsorted(first, numbers[own], side="right") - 1
                group, within = np.divmod(numbers[own] - first[row], copies[row])
                sequences[own] = sequence[row] + group
                offsets[own] = offset[row] + within * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequences), pa.array(offsets)],
                                             names=[*names, "sequence_id", "offset"])

    numbered = number_rows(pieces, ["length"], F.struct("doc_id", "piece", "ids_crc32"), "_number")
    schema = pieces.select(names).schema.add("sequence_id", "long").add("offset", "long")
    return numbered.select(*names, "_number").mapInArrow(place, schema)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"))
