"""Harmonic packing of tokenised documents into sequences of a fixed capacity.

A document that fits k times but not k + 1 times into a sequence belongs to
class k, and each sequence of class k takes exactly k of them, whole.  What room
they leave goes to waiting documents of other classes: first to those that fit,
and then to the beginning of one that is cut there, so at most one document is
cut for each sequence.  Only documents beyond the capacity are cut before that.
Tasks pack on their own, so nothing is shuffled.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from meteoform.llm.bpe import Merges, WordStore, spread
from meteoform.llm.words import slices

CAPACITY = 4096
#: The last class; shorter pieces share sequences as they come.
CLASSES = 64
#: Room for fewer ids than this stays empty, rather than cut a document for it.
LEAST_CUT = 32
#: Closes each document.
END_ID = 2

SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


class WordEndCodec:
    """Ids by a lower-casing BPE tokenizer that marks word ends and drops white space.

    Words of common Latin characters are folded together by the tokenizer's own
    merges; all others go through the tokenizers library one by one.
    """

    def __init__(self, definition: str):
        self._definition = definition
        model = json.loads(definition)["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        merges = [x if isinstance(x, list) else x.split(" ") for x in model["merges"]]
        self._merges = Merges(*np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]).T)
        # Bytes stand in the vocabulary as printable characters: themselves, or from 256 on in their order.
        shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = iter(range(256, 512))
        chars = [chr(i if i in shown else next(hidden)) for i in range(256)]
        self._inner = np.array([vocab[c] for c in chars])
        self._final = np.array([vocab[c + end] for c in chars])
        self._words = WordStore(self.fold, lower=True)
        self._common = regex.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*")
        self._split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def fold(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word, one after another, and how many each has."""
        found = [self._split.findall(word.lower()) if self._common.fullmatch(word) else None for word in words]
        matches = {match: i for i, match in enumerate(dict.fromkeys(x for own in found for x in own or ()))}
        encoded = [match.encode() for match in matches]
        sizes = np.array([len(x) for x in encoded], dtype=np.int64)
        raw = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        ids = self._inner[raw]
        last = np.cumsum(sizes) - 1
        ids[last] = self._final[raw[last]]
        ids, lengths = self._merges.fold(ids, sizes)
        begin = np.cumsum(lengths) - lengths
        others = [self._library.encode(word, add_special_tokens=False).ids for word, own in zip(words, found) if own is None]
        if others:
            begin = np.append(begin, len(ids) + np.cumsum([0, *map(len, others)])[:-1])
            lengths = np.append(lengths, [len(x) for x in others])
            ids = np.append(ids, [i for x in others for i in x]).astype(np.int64)
        other = iter(range(len(matches), len(begin)))
        at = np.array([i for own in found for i in ((next(other),) if own is None else map(matches.__getitem__, own))], dtype=np.int64)
        ends = np.cumsum([1 if own is None else len(own) for own in found])
        totals = np.concatenate([[0], np.cumsum(lengths[at])])[np.append(0, ends)]
        return ids[spread(begin[at], lengths[at])], np.diff(totals)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        ids, first = self._words.ids(texts)
        return [ids[a:b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


@lru_cache(maxsize=1)
def codec_of(definition: str) -> WordEndCodec:
    """One codec for all tasks of a Python worker, with the words that it has met."""
    return WordEndCodec(definition)


class Packer:
    """Packs the pieces of one task; `rows` gathers them as they find their places."""

    def __init__(self, capacity: int, first_sequence: int):
        self.rows: list[tuple] = []
        self._capacity, self._next = capacity, first_sequence
        self._waiting: list[list[tuple]] = [[] for _ in range(CLASSES + 2)]
        self._short = 0  # ids of the pieces beyond the last class
        self._complete: list[list[tuple]] = []
        self._sequence: list[tuple] | None = None
        self._room = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        for start in range(0, len(ids), self._capacity):
            self._wait((doc_id, start, ids[start:start + self._capacity], len(ids)))
            while self._fill() and self._complete:
                self._begin(self._complete.pop())

    def finish(self) -> None:
        """Pieces of incomplete classes share sequences; only the last one stays short."""
        while any(self._waiting) or self._complete:
            self._begin(self._complete.pop() if self._complete else [])
            self._fill()
        if self._sequence:
            self._close()

    def _wait(self, piece: tuple) -> None:
        size = len(piece[2])
        count = min(self._capacity // size, CLASSES + 1)
        pieces = self._waiting[count]
        if count > CLASSES:
            if self._short + size > self._capacity:
                self._complete.append(pieces)
                pieces = self._waiting[count] = []
                self._short = 0
            self._short += size
        pieces.append(piece)
        if len(pieces) == count <= CLASSES:
            self._complete.append(pieces)
            self._waiting[count] = []

    def _begin(self, pieces: list[tuple]) -> None:
        if self._sequence is None:
            self._sequence, self._room = [], self._capacity
        self._sequence += pieces
        self._room -= sum(len(piece[2]) for piece in pieces)

    def _fill(self) -> bool:
        """Fill the open sequence from waiting pieces; False if too few wait and it stays open."""
        if self._sequence is None:
            return True
        while self._room >= LEAST_CUT:
            fitting = -(-self._capacity // self._room)
            # The longest that surely fits, or else the longest of all, to be cut.
            pieces = next(filter(None, self._waiting[fitting:]), None) or next(filter(None, self._waiting), None)
            if pieces is None:
                if not self._complete:
                    return False
                pieces = self._complete.pop()
                for piece in pieces[1:]:
                    self._wait(piece)
                del pieces[1:]
            doc_id, start, ids, total = pieces.pop()
            if pieces is self._waiting[-1]:
                self._short -= len(ids)
            if len(ids) > self._room:
                self._wait((doc_id, start + self._room, ids[self._room:], total))
            self._begin([(doc_id, start, ids[:self._room], total)])
        self._close()
        return True

    def _close(self) -> None:
        offset = 0
        for doc_id, start, ids, total in self._sequence:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, self._next, offset))
            offset += len(ids)
        self._next += 1
        self._sequence = None


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: its document, place there, digest, and place in its sequence.

    ``tokenizer`` is the tokenizer's JSON definition.  Each document's ids end
    with id 2, so a null or empty text has just that one.  Sequence ids are
    unique; they follow the input's partitions.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        packer = Packer(capacity, TaskContext.get().partitionId() << 32)

        def packed() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [()] * 7
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for part in slices(batch, "text"):
                for doc_id, ids in zip(part["doc_id"].to_pylist(), codec.encode(part["text"])):
                    packer.add(doc_id, np.append(ids, np.uint32(END_ID)))
                yield packed()
        packer.finish()
        yield packed()

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(pack, SCHEMA)


def read_tokenizer(tokenizers: str | None = None) -> str:
    """The definition in the folder ``tokenizers``, TOKENIZER_DIR by default."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_tokenizer())
