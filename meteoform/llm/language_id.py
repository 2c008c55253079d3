"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams of one to three characters
by rank.  A text is compared with each profile by how far its own most
frequent n-grams stand out of place; the nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: N-grams in a profile.
PROFILE_SIZE = 400
#: About so many labelled documents of each language are read to learn its profile.
LEARN_FROM = 2_000
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text as codes, ascending, and their counts.

    Letters are lower-cased; whatever stands between words counts as one kind
    of character, which no n-gram has in its middle or on its own.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[points]
    code = np.where(letter, points, 1).astype(np.int64)
    two = code[:-1] | code[1:] << 21
    grams = np.concatenate([code[letter], two[letter[:-1] | letter[1:]], (two[:-1] | code[2:] << 42)[letter[1:-1]]])
    return np.unique(grams, return_counts=True)


def _top(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams by rank; among equally frequent ones the smaller code leads."""
    return codes[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                   documents_per_language: int = LEARN_FROM) -> dict[str, np.ndarray]:
    """Each language's ranked n-grams, from about ``documents_per_language`` documents of each.

    The documents are chosen by a hash of their id.  The bound keeps the learned
    counts small enough for Spark's driver, whatever the size of the corpus.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    found = {row.lang: row["count"] for row in docs.groupBy("lang").count().collect()}
    if not found:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in found.items() for x in (lang, documents_per_language / n)])
    chosen = docs.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang")["text"]:
                codes, counts = gram_counts("\n".join(texts))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)],
                                                 names=["lang", "gram", "n"])

    grams = (chosen.select("lang", "text").mapInArrow(count, "lang string, gram bigint, n bigint")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas().sort_values("gram"))
    return {lang: _top(own["gram"].to_numpy(), own["n"].to_numpy()) for lang, own in grams.groupby("lang")}


def _predict(profiles: dict[str, np.ndarray]):
    langs = sorted(profiles)
    grams = np.unique(np.concatenate([np.zeros(0, np.int64), *profiles.values()]))
    ranks = np.full((len(grams), len(langs)), -1)
    for i, lang in enumerate(langs):
        ranks[np.searchsorted(grams, profiles[lang]), i] = np.arange(len(profiles[lang]))

    def nearest(text: str | None) -> tuple[str, float]:
        codes, counts = gram_counts(text or "")
        if not len(codes) or not langs:
            return UNDETERMINED, 0.0
        top = _top(codes, counts)
        at = np.minimum(np.searchsorted(grams, top), len(grams) - 1)
        known = ranks[at] * (grams[at] == top)[:, None] - (grams[at] != top)[:, None]
        places = np.where(known >= 0, np.abs(known - np.arange(len(top))[:, None]), PROFILE_SIZE)
        distance = places.mean(axis=0) / PROFILE_SIZE
        best = int(distance.argmin())
        return langs[best], float(1 - distance[best])

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [nearest(text) for text in batch.pop("text")]
            batch["lang_pred"] = pd.Series([lang for lang, _ in found], dtype=object, index=batch.index)
            batch["score"] = pd.Series([score for _, score in found], dtype=float, index=batch.index)
            yield batch
    return predict


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], held_out: Column | None = None,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: held_out (if given), lang_pred and a score from 0 to 1.

    The language is ``und`` with score 0 for a null text, one without a letter,
    or if no profile was learned.  Of equally near languages the first by name
    is taken.  The whole text counts, whatever its length.
    """
    extra = [] if held_out is None else [F.coalesce(held_out, F.lit(False)).alias("held_out")]
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), *extra, F.col(text_col).cast("string").alias("text"))
    kept = "doc_id bigint, " + "held_out boolean, " * len(extra)
    return rows.mapInPandas(_predict(profiles), kept + "lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn from three quarters of the labelled documents; predict all, marking the quarter held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify_languages(docs, learn_profiles(docs.where(~held_out)), held_out)
