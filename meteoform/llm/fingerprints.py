"""Document fingerprints: every shingle hash below a fixed fraction of the hash space.

Because the fraction is fixed, a long text keeps more hashes than a short one
and two sketches keep or drop a common shingle alike.  So the share of a small
sketch found in a large one estimates how much of the small text the large one
contains, and the sketch of joined texts is the union of their sketches.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from meteoform.llm.words import hash_shingles, hash_words, slices

SHINGLE_WORDS = 5
KEEP_ONE_IN = 4
#: Texts with fewer hashes below the threshold are compared by all their shingles.
LEAST_HASHES = 16
ROWS_PER_TASK = 20_000

SCHEMA = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double")


def sketches(texts: list[str], shingle_words: int = SHINGLE_WORDS, keep_one_in: int = KEEP_ONE_IN) -> list[np.ndarray]:
    """The sketch of each text: sorted distinct 32-bit hashes below 2**32 / keep_one_in.

    The smallest hash is kept in any case, so that only a text without words
    has an empty sketch.
    """
    hashes, ranges = hash_shingles(*hash_words(pa.array(texts, pa.string())), shingle_words)
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    bound = (1 << 32) // keep_one_in
    found = []
    for start, end in zip(ranges[:-1].tolist(), ranges[1:].tolist()):
        own = hashes[start:end]
        kept = own[own < bound]
        found.append(np.unique(kept) if len(kept) or start == end else own.min(keepdims=True))
    return found


def merge(first: np.ndarray, second: np.ndarray, keep_one_in: int = KEEP_ONE_IN) -> np.ndarray:
    """The sketch of two texts' shingles together, from their sketches alone."""
    both = np.union1d(first, second)
    kept = both[both < (1 << 32) // keep_one_in]
    return kept if len(kept) else both[:1]


def _share(first: np.ndarray, second: np.ndarray) -> float:
    if not len(first) or not len(second):
        return float(len(first) == len(second))
    return len(np.intersect1d(first, second, assume_unique=True)) / min(len(first), len(second))


def containment(first: np.ndarray, second: np.ndarray, keep_one_in: int = KEEP_ONE_IN, least: int = 1) -> float | None:
    """Estimated share of the smaller text's shingles that the other text has, 0 to 1.

    Two empty sketches are alike (1); an empty and a filled one are not (0).
    None if either has fewer than ``least`` hashes below the threshold: only
    those are kept from every text alike, so there is too little to compare.
    """
    if not len(first) or not len(second):
        return _share(first, second)
    below = [x[x < (1 << 32) // keep_one_in] for x in (first, second)]
    return _share(*below) if min(map(len, below)) >= least else None


def exact_containment(first: str, second: str, shingle_words: int = SHINGLE_WORDS) -> float:
    """The share of the smaller text's shingles that the other text has.

    If a text has fewer words than a shingle, both are compared in runs of so many words.
    """
    words, begins = hash_words(pa.array([first, second], pa.string()))
    hashes, ranges = hash_shingles(words, begins, int(np.clip(np.diff(begins).min(), 1, shingle_words)))
    return _share(np.unique(hashes[:ranges[1]]), np.unique(hashes[ranges[1]:]))


def _likeness(a: tuple[str, np.ndarray], b: tuple[str, np.ndarray]) -> float:
    """By the sketches, or by the texts where the sketches hold too little."""
    estimate = containment(a[1], b[1], least=LEAST_HASHES)
    return exact_containment(a[0], b[0]) if estimate is None else estimate


def to_text(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u4").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), dtype="<u4")


def with_followers(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Lay the documents out so that each task meets them in id order, each followed by the next.

    Returns (range_no, follower, doc_id, text): ids fall into consecutive
    ranges, one shuffle brings a range together, and each range also gets the
    first document of the next range (the last range: the very first document)
    as its follower.  Only the ids are read to find the ranges, and the driver
    holds one id per range.  Rows without an id are left out.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ids = docs.select("doc_id").where("doc_id is not null")
    rows = ids.count()
    ranges = max(rows // ROWS_PER_TASK, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = ids.select(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)).head()[0] or []

    edges = np.array(sorted(set(cuts)), dtype=np.int64)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, ids.to_numpy(), side="right"))

    firsts = sorted(ids.groupBy(range_of("doc_id").alias("range_no")).agg(F.min("doc_id").alias("id")).collect())
    if not firsts:
        return docs.select(F.lit(0).alias("range_no"), F.lit(False).alias("follower"), "doc_id", "text").limit(0)
    first_ids = np.array([row.id for row in firsts])
    before = np.roll([row.range_no for row in firsts], 1)

    @F.pandas_udf("array<int>")
    def ranges_of(ids: pd.Series) -> pd.Series:
        """A document's own range and, if it is the first there, the one before, which it follows."""
        ids = ids.to_numpy()
        at = np.minimum(np.searchsorted(first_ids, ids), len(first_ids) - 1)
        own = np.searchsorted(edges, ids, side="right")
        return pd.Series([[a, b] if first else [a] for a, b, first in zip(own.tolist(), before[at].tolist(), first_ids[at] == ids)], dtype=object)

    places = F.transform(ranges_of("doc_id"), lambda range_no, at: F.struct(range_no.alias("range_no"), (at > 0).alias("follower")))
    docs = docs.where("doc_id is not null")
    return (docs.select(F.explode(places).alias("place"), "doc_id", "text")
            .select("place.*", "doc_id", "text")
            .repartition(ranges, "range_no").sortWithinPartitions("range_no", "follower", "doc_id"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None  # the last row met, which still waits for its follower
    for batch in batches:
        for part in slices(batch, "text"):
            rows = list(zip(part["follower"].to_pylist(), part["doc_id"].to_pylist(), (x or "" for x in part["text"].to_pylist())))
            own = sketches([text for *_, text in rows])
            met = ([held] if held else []) + [(*row, sketch) for row, sketch in zip(rows, own)]
            held = met[-1]
            pairs = [(a, b) for a, b in zip(met, met[1:]) if not a[0]]
            edited = [a[2][:len(a[2]) - len(a[2]) // 4] + b[2][:len(a[2]) // 4] for a, b in pairs]
            edited_sketches = sketches(edited)
            yield pa.RecordBatch.from_arrays([
                pa.array([a[1] for a, _ in pairs], pa.int64()),
                pa.array([len(a[2]) for a, _ in pairs], pa.int64()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
                pa.array([to_text(a[3]) for a, _ in pairs], pa.string()),
                pa.array([to_text(x) for x in edited_sketches], pa.string()),
                pa.array([_likeness(a[2:], x) for (a, _), x in zip(pairs, zip(edited, edited_sketches))], pa.float64()),
                pa.array([_likeness(a[2:], b[2:]) for a, b in pairs], pa.float64()),
            ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and measure how an edit and the next document differ from it.

    The edited text has its last quarter replaced by the start of the next
    document in id order (after the last one: the first).  A null text counts
    as empty; ids are expected to be unique, and rows without one are left out.
    """
    return with_followers(docs, id_col, text_col).mapInArrow(_compare, SCHEMA)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    return fingerprint_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
