"""Encoding texts into the pieces of a SentencePiece model, and back.

The best split of a text is found by the Viterbi algorithm while the text
streams by.  Only a window behind the last certain boundary is remembered: as
soon as every split that may still win runs through one boundary, the pieces
before it are final and are given out.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .common import read_table
from .words import REMEMBERED_WORDS, texts_of

SPACE_MARK = "▁"
#: Characters that the splitting looks at before it gives out what is certain.
WINDOW = 256
#: Length up to which the pieces of a part are remembered.
LONGEST_PART = 64


class Pieces(dict):
    """Ids of the pieces of a model, as 32-bit numbers, for parts of texts that start with a space.

    No piece has a space behind another character, so that every split of a
    text runs through the start of each word, and a part's pieces never depend
    on what surrounds it.  Parts met before are remembered.
    """

    def __init__(self, vocabulary: str) -> None:
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        model = SentencePieceProcessor(model_file=vocabulary)
        ids = range(model.vocab_size())
        names, scores = [model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        if max(len(names[i]) for i in plain) > 64 or any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", names[i]) for i in plain):
            raise ValueError("the vocabulary has pieces that join words or are longer than 64 characters")
        # Scores that only rank the pieces 0, -1, -2, ... become log shares by Zipf's law.
        if all(float(scores[i]).is_integer() for i in plain):
            scores = [-math.log(2 - score) for score in scores]
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.byte_score = min(scores) - 1
        #: Every beginning of a piece, with ids and score where it is a piece itself.
        self.beginnings: dict[str, tuple[tuple[int, ...], float] | None] = {}
        for i in plain:
            for end in range(1, len(names[i])):
                self.beginnings.setdefault(names[i][:end], None)
            self.beginnings[names[i]] = (i,), scores[i]
        #: Neighbouring characters that some piece holds; every split runs between any others.
        self.joined = {names[i][k:k + 2] for i in plain for k in range(len(names[i]) - 1)}
        self.restored = self.bytes_of_ids(names, set(plain))

    def bytes_of_ids(self, names: list[str], plain: set[int]) -> list[bytes]:
        """The bytes that each id stands for; none for control ids."""
        table = [name.replace(SPACE_MARK, " ").encode() if i in plain else b"" for i, name in enumerate(names)]
        for byte, i in enumerate(self.byte_ids):
            table[i] = bytes([byte])
        return table

    def __missing__(self, part: str) -> bytes:
        word = part.rstrip(".,;:!?\n")
        if word != part and word and part[len(word) - 1:len(word) + 1] not in self.joined:
            return self.remembered(part, self[word] + self[part[len(word):]])
        ids: list[int] = []
        for i, some in enumerate(part.split(SPACE_MARK)):
            if i:  # a mark in the text itself is no space
                ids += [self.byte_ids[byte] for byte in SPACE_MARK.encode()]
            ids += self.split(some.replace(" ", SPACE_MARK))
        return self.remembered(part, array("i", ids).tobytes())

    def remembered(self, part: str, ids: bytes) -> bytes:
        """``ids``, kept for the next time unless ``part`` is so long that it hardly comes again."""
        if len(part) <= LONGEST_PART:
            self[part] = ids
        return ids

    def split(self, text: str) -> Iterable[int]:
        """The ids of the best split of ``text``."""
        return self.path(*self.best_splits(text, len(text)), len(text)) if len(text) <= WINDOW else self.stream(text)

    def stream(self, text: str) -> Iterator[int]:
        """The ids of the best split of ``text``, given out as soon as they are certain."""
        certain, window = 0, WINDOW
        while certain < len(text):
            stop = min(len(text) - certain, window)
            starts, last = self.best_splits(text[certain:certain + stop + 64], stop)
            boundary = stop if certain + stop == len(text) else self.common_boundary(starts, stop)
            if not boundary:
                window *= 2
                continue
            yield from self.path(starts, last, boundary)
            certain, window = certain + boundary, WINDOW

    @staticmethod
    def path(starts: list[int], last: list[tuple[int, ...]], end: int) -> list[int]:
        """The ids of the best split to ``end``."""
        ids: list[int] = []
        while end:
            ids[:0] = last[end]
            end = starts[end]
        return ids

    def best_splits(self, text: str, stop: int) -> tuple[list[int], list[tuple[int, ...]]]:
        """For each place of ``text`` the start and the ids of the last piece of the best split that ends there.

        Pieces start before ``stop``; places that none of them reaches have no ids.
        """
        find, size = self.beginnings.get, len(text)
        scores, starts, last = [-math.inf] * (size + 1), [0] * (size + 1), [()] * (size + 1)
        scores[0] = 0.0
        for at in range(stop):
            so_far, end = scores[at], at + 1
            begun = find(text[at:end], False)
            if not begun:  # no piece of one character: spell it in bytes
                spelled = tuple(self.byte_ids[byte] for byte in text[at].encode())
                if (score := so_far + self.byte_score * len(spelled)) > scores[end]:
                    scores[end], starts[end], last[end] = score, at, spelled
            while begun is not False:
                if begun:
                    score = so_far + begun[1]
                    if score > scores[end]:
                        scores[end], starts[end], last[end] = score, at, begun[0]
                if end == size:
                    break
                end += 1
                begun = find(text[at:end], False)
        return starts, last

    @staticmethod
    def common_boundary(starts: list[int], stop: int) -> int:
        """The last place that the best splits to ``stop`` and to each place behind it all run through."""
        ends = {end for end in range(stop, len(starts)) if end == stop or starts[end]}
        while len(ends) > 1:
            # The farthest end steps back along its split until all have met.
            farthest = max(ends)
            ends.remove(farthest)
            ends.add(starts[farthest])
        return ends.pop()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, with a space put before it."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, re.findall(" +[^ ]*", " " + text))), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``encode`` was given."""
        return b"".join(map(self.restored.__getitem__, ids.tolist()))[1:].decode()


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, n_pieces, ids, restored`` of every row of ``docs``.

    ``restored`` says whether decoding ``ids`` gives exactly the text again.
    ``vocabulary`` is a model with byte pieces that every executor can open;
    by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    A null text counts as an empty one, which is one space.  Repeated rows are
    kept, other columns are ignored, and an empty table gives an empty result.
    """
    model = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            done = 0
            for texts in texts_of(batch):
                ids = [pieces.encode(text) for text in texts]
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                restored = [pieces.decode(own) == text for own, text in zip(ids, texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[done:done + len(texts)], pa.array(np.diff(ends)), lists, pa.array(restored)],
                    names=["doc_id", "n_pieces", "ids", "restored"])
                done += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, n_pieces long, ids array<int>, restored boolean")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pieces of all documents."""
    return encode_texts(read_table(spark, base_dir, "documents"))
