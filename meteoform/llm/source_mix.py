"""Mix sources to target token counts by entropy balancing.

Each document gets a rate, the number of copies it should have on average.
Among all rates that give a source its target, the ones that change the
corpus least (in relative entropy to one copy each) grow or shrink
exponentially with a document's size, up to the most copies allowed.  So one
number per source, its tilt, describes them all: the minimum of a convex dual
function, found by Newton steps.  A step is one aggregate over how many
documents of each size a source has, for all sources at once.

Rates become whole copies from the largest size to the smallest, and what
rounding takes or adds at one size is made up at the next, so a source with
more than a few documents comes within a hundredth of its target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType

from meteoform.operators.keys import with_sequence
from meteoform.session import checkpoint_root

#: Weights of the sources in ascending order, repeated; tokens of the mix per token of the corpus; copies of a document.
WEIGHTS = (3, 1, 2)
TOTAL_PERCENT = 150
MOST_COPIES = 2
#: Documents of one source and size that are ranked together, about; larger groups are split.
RANKED_TOGETHER = 2000
NEWTON_STEPS = 60


@F.pandas_udf(LongType())
def _count_words(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: len(text.split()) if text else 0).astype("int64")


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for a null text."""
    return _count_words(text.cast("string").cast("binary"))


def share_out(sources: DataFrame, total: float, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to (source, size, weight): the total by weight, at most ``most_copies`` times each size.

    What a full source can't take goes to the others by weight, until none is above its bound.
    """
    cap = most_copies * F.col("size")
    level, full = 0.0, -1
    while True:
        above = F.col("weight") * level >= cap
        row = sources.agg(F.count_if(above), F.sum(F.when(above, cap)), F.sum(F.when(~above, F.col("weight")))).head()
        if row[0] == full or not row[2]:
            return sources.withColumn("target", F.when(above, cap).otherwise(F.col("weight") * level).cast("double"))
        full, level = row[0], (total - (row[1] or 0)) / row[2]


def source_tilts(cells: DataFrame, sources: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """(source, tilt): a document's rate is exp(tilt * size / largest), ``most_copies`` at most.

    ``cells`` holds (source, size, n), ``sources`` (source, size, target).
    """
    ranges = cells.where("size > 0").groupBy("source").agg(F.min("size").alias("least"), F.max("size").alias("largest"))
    wide = F.col("largest") / F.col("least")
    # Between these bounds lies the answer: all documents at most at the target's share, or all at their most copies.
    low = F.when(F.col("target") < F.col("size"), F.log(F.col("target") / F.col("size")) * wide).otherwise(0.0)
    high = F.when(F.col("target") < F.col("size"), 0.0).otherwise(math.log(most_copies) * wide)
    start = F.when(F.col("target") >= most_copies * F.col("size"), high).otherwise(0.0)
    state = sources.where("target > 0").join(ranges, "source").select("source", "target", "largest", low.alias("low"), high.alias("high"), start.alias("tilt"), F.lit(True).alias("open"))

    share = F.col("size") / F.col("largest")
    rate = F.exp(F.col("tilt") * share)
    words = F.col("n") * F.col("size")
    # Sums of decimals don't depend on the order of the rows, so reruns agree.
    taken = F.sum((words * F.least(rate, F.lit(float(most_copies)))).cast("decimal(38,6)")).cast("double").alias("taken")
    slope = F.sum(F.when(rate < most_copies, words * rate * share).otherwise(0.0).cast("decimal(38,6)")).cast("double").alias("slope")
    for _ in range(NEWTON_STEPS):
        now = state.join(cells.where("size > 0").join(state.select("source", "tilt", "largest"), "source").groupBy("source").agg(taken, slope), "source")
        over = F.col("taken") > F.col("target")
        now = now.withColumns({"low": F.when(over, F.col("low")).otherwise(F.col("tilt")), "high": F.when(over, F.col("tilt")).otherwise(F.col("high"))})
        # The logarithm of the words taken is nearly straight in the tilt, so the step aims at that of the target.
        step = F.col("tilt") - F.try_divide(F.col("taken") * F.log(F.col("taken") / F.col("target")), F.col("slope"))
        step = F.when((step > F.col("low")) & (step < F.col("high")), step).otherwise((F.col("low") + F.col("high")) / 2)
        near = F.abs(F.col("taken") - F.col("target")) <= F.greatest(F.lit(0.5), F.col("target") * 1e-9)
        state = now.select("source", "target", "largest", "low", "high", F.when(near, F.col("tilt")).otherwise(step).alias("tilt"), (~near).alias("open")).checkpoint()
        if state.where("open").isEmpty():
            break
    return state.select("source", "tilt", "largest")


def _round_copies(cells: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for each size of one source, its error carried from larger to smaller sizes.

    Rates are rounded to a neighbouring whole number; only where few documents
    leave the total over a hundredth off, to any allowed one.
    """
    cells = cells.sort_values("size", ascending=False, ignore_index=True)
    sizes, wanted = cells["size"].to_numpy(), cells["wanted"].to_numpy()
    for least, most in ((np.floor(wanted), np.ceil(wanted)), (np.zeros(len(cells)), cells["most"].to_numpy())):
        copies, carried = [], 0.0
        for size, want, low, high in zip(sizes.tolist(), wanted.tolist(), least.tolist(), most.tolist()):
            carried += want * size
            copies.append(min(max(math.floor(carried / size + 0.5), low), high))
            carried -= copies[-1] * size
        if abs(carried) <= 0.01 * (wanted * sizes).sum():
            break
    return cells[["source", "size"]].assign(copies=np.array(copies, np.int64))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_percent: int = TOTAL_PERCENT, most_copies: int = MOST_COPIES,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(doc_id, size, source_size, target, copies) of each row.

    ``size`` counts the text's words.  The sources in ascending order, rows
    without a source last, have the given weights in turn, and share
    ``total_percent`` of all words; see `share_out`.  ``copies`` says how often
    the mix holds a document, ``most_copies`` at most.  Longer documents take
    more of the change than shorter ones.

    Texts without words, nulls included, have size 0 and no copies.  Repeated
    rows are documents of their own.  Reruns give the same copies.
    """
    checkpoint_root(docs.sparkSession)
    # Texts are read once; a null source stays apart from an empty one.
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    sized = docs.select(F.col(id_col).alias("doc_id"), key.alias("source"), word_count(F.col(text_col)).alias("size")).checkpoint()
    parts = sized.count() // RANKED_TOGETHER + 1
    sized = sized.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))
    counts = sized.groupBy("source", "size", "part").agg(F.count("*").alias("n")).checkpoint()
    cells = counts.groupBy("source", "size").agg(F.sum("n").alias("n")).checkpoint()

    sources = with_sequence(cells.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("size")), [F.col("source") == "", F.col("source")], "place", 0).checkpoint()
    sources = sources.withColumn("weight", F.array(*map(F.lit, weights))[F.col("place") % len(weights)])
    total = (sources.agg(F.sum("size")).head()[0] or 0) * total_percent / 100
    sources = share_out(sources, total, most_copies)

    rated = cells.where("size > 0").join(source_tilts(cells, sources, most_copies), "source")
    rate = F.least(F.exp(F.col("tilt") * F.col("size") / F.col("largest")), F.lit(float(most_copies)))
    # One row per size, however many documents have it.
    copies = rated.select("source", "size", (F.col("n") * rate).alias("wanted"), (most_copies * F.col("n")).alias("most")).groupBy("source").applyInPandas(
        _round_copies, "source string, size bigint, copies bigint")

    # Each document gets the whole share; those that come first in their group get one more until none is left.
    before = F.coalesce(F.sum("n").over(Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    split = counts.withColumn("before", before).join(cells.withColumnRenamed("n", "all"), ["source", "size"]).join(copies, ["source", "size"], "left")
    split = split.select("source", "size", "part", F.expr("copies div all").alias("each"), (F.col("copies") % F.col("all") - F.col("before")).alias("more"))
    split = split.join(sources.select("source", F.col("size").alias("source_size"), "target"), "source")
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(F.xxhash64(F.lit("more"), "doc_id"), "doc_id"))
    return sized.join(split, ["source", "size", "part"]).select(
        "doc_id", "size", "source_size", "target", F.coalesce(F.col("each") + (rank <= F.col("more")).cast("bigint"), F.lit(0)).alias("copies"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's words in a mix of one and a half times the corpus."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
