"""Byte-level BPE: encode texts by ranked merges, and decode ids by joining their byte pieces."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from meteoform.llm.bpe import Merges, WordStore, spread
from meteoform.llm.words import slices

#: Matches are encoded one by one.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space beyond ASCII; the usual cut into words does not know it.
RARE_BLANK = "[\u0085   -     　]"


def read_ranks(table: bytes) -> dict[bytes, int]:
    """The ranks in a table whose lines hold a base64 piece and its rank."""
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, table.splitlines())}


class ByteCodec:
    """Encodes and decodes with one table of ranks; a piece's rank is its id."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self._split = regex.compile(split)
        self._single = np.array([ranks[bytes([i])] for i in range(256)])
        self.names = [str(i) for i in range(max(ranks.values()) + 1)]
        self._pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self._pieces[i] = piece
        pairs = [(ranks[piece[:i]], ranks[piece[i:]], rank) for piece, rank in sorted(ranks.items(), key=lambda x: x[1])
                 for i in range(1, len(piece)) if piece[:i] in ranks and piece[i:] in ranks]
        self._merges = Merges(*np.array(pairs).T)
        self._words = WordStore(self.fold, lower=False)

    def fold(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word, one after another, and how many each has."""
        found = [self._split.findall(word) for word in words]
        matches = {match: i for i, match in enumerate(dict.fromkeys(x for own in found for x in own))}
        encoded = [match.encode() for match in matches]
        ids, lengths = self._merges.fold(self._single[np.frombuffer(b"".join(encoded), dtype=np.uint8)], np.array([len(x) for x in encoded], dtype=np.int64))
        begin = np.cumsum(lengths) - lengths
        at = np.array([matches[x] for own in found for x in own], dtype=np.int64)
        counts = np.array([len(own) for own in found], dtype=np.int64)
        totals = np.concatenate([[0], np.cumsum(lengths[at])])
        ends = np.cumsum(counts)
        return ids[spread(begin[at], lengths[at])], totals[ends] - totals[ends - counts]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        texts = pc.fill_null(texts, "")
        rare = pc.match_substring_regex(texts, RARE_BLANK).to_numpy(zero_copy_only=False)
        ids, first = self._words.ids(pc.if_else(pa.array(rare), "", texts))
        found = [ids[a:b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
        for i in np.flatnonzero(rare).tolist():
            found[i] = self.fold([texts[i].as_py()])[0]
        return found

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self._pieces.__getitem__, ids))


@lru_cache(maxsize=1)
def codec_of(table: bytes) -> ByteCodec:
    """One codec for all tasks of a Python worker, with the words that it has met."""
    return ByteCodec(read_ranks(table))


def encode_texts(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: n_tokens, and digests of its ids (decimal, joined by a space) and of the bytes decoded from them.

    ``ranks`` is a table as `read_ranks` takes it.  A null text counts as empty and has no ids.  Every text decodes to itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, encoded, decoded = [], [], []
                for own in codec.encode(part["text"]):
                    ids = own.tolist()
                    sizes.append(len(ids))
                    encoded.append(hashlib.sha256(" ".join(map(codec.names.__getitem__, ids)).encode()).hexdigest())
                    decoded.append(hashlib.sha256(codec.decode(ids)).hexdigest())
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                                                 names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        code, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_byte_tokens(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode all documents; ``tokenizers`` is the folder of the rank file, TOKENIZER_DIR by default."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as table:
        return encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), table.read())
