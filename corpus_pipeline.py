"""A training corpus from raw documents: filter, deduplicate, mask and pack.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is
written and read again before the next stage, so a lost executor or a failed
stage never repeats the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from meteoform.llm.line_dedup import drop_later_matches
from meteoform.llm.ngram_jaccard import ngram_groups
from meteoform.llm.packing import pack_documents, read_tokenizer
from meteoform.llm.personal_data import learn_segments, mask_personal_data
from meteoform.llm.quality import good_documents
from meteoform.session import checkpoint_root, run_folder

#: Documents are near copies if they share this percentage of their runs of so many words.
COPY_WORDS = 5
COPY_PERCENT = 80


def _with_length(docs: DataFrame) -> DataFrame:
    """n_chars follows the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and the cuts of their language and source."""
    return good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier line of the corpus nearly equals."""
    return _with_length(drop_later_matches(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies, by id; rows without an id come last.

    Rows with the same id and text count as one document, rows with the same id
    and different texts as several.
    """
    checkpoint_root(spark)
    # A name that no column of the documents has.
    row = "_row" + "_" * max(map(len, docs.columns))
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    repeated = rows.groupBy(row).count().where("count > 1").select(row).checkpoint()
    if not repeated.isEmpty():
        again = rows.join(repeated, row, "left_semi").dropDuplicates(["doc_id", "text"])
        rows = rows.join(repeated, row, "left_anti").unionByName(again)
    groups = ngram_groups(rows, row, width=COPY_WORDS, percent=COPY_PERCENT).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(f"first.{row}"), row, "left_semi").select(docs.columns)


def mask_persons(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets."""
    return _with_length(mask_personal_data(docs, learn_segments(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_persons),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the table ``documents`` in ``sf_dir`` to packed sequences."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
