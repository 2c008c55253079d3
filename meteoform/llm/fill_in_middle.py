"""Fill-in-the-middle training texts: cut a text between lines and move its middle to the end.

Both cuts are drawn as ranks, that is as numbers of lines before the cut.  A
skip list over the lines turns a rank into a place in the text: each entry of
an express lane carries how many lines and how many code points it spans, so
a search moves right while the lines passed stay within the rank, then goes
down a lane, and the code points passed on the way are the place.  Only line
lengths go to Python; the texts are cut and joined by Spark.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
SEED = 7
#: Percentage of texts that are cut, and of those, how many begin with the suffix.
CUT_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50
#: Entries of a lane that one entry of the lane above spans.
STRIDE = 16


class SkipList:
    """Express lanes over a row of units with known widths; lane 0 holds the units themselves."""

    def __init__(self, widths: np.ndarray, stride: int = STRIDE):
        self.stride = stride
        self.lanes = [(np.ones(len(widths), np.int64), np.asarray(widths, np.int64))]
        while len(self.lanes[-1][0]) > stride:
            units, chars = self.lanes[-1]
            heads = np.arange(0, len(units), stride)
            self.lanes.append((np.add.reduceat(units, heads), np.add.reduceat(chars, heads)))

    def place(self, rank: int) -> int:
        """Code points before the unit of this rank; all of them if the rank is the number of units."""
        at = passed = chars_passed = 0
        for units, chars in reversed(self.lanes):
            while at < len(units) and passed + units[at] <= rank:
                passed, chars_passed, at = passed + int(units[at]), chars_passed + int(chars[at]), at + 1
            at *= self.stride
        return chars_passed


@F.pandas_udf(StructType([StructField("first", LongType()), StructField("second", LongType())]))
def _cut_places(widths: pd.Series, low: pd.Series, high: pd.Series) -> pd.DataFrame:
    found = []
    for row, *ranks in zip(widths, low, high):
        lanes = SkipList(row)
        found.append([lanes.place(rank) for rank in ranks])
    return pd.DataFrame(found, columns=["first", "second"], dtype="int64")


def _line_widths(text: Column) -> Column:
    """Code points of each line with its line feed; what follows the last line feed is a line if not empty."""
    parts = F.transform(F.split(text, "\n"), lambda part: F.length(part) + 1)
    last = F.element_at(parts, -1) - 1
    before = F.slice(parts, F.lit(1), F.size(parts) - 1)
    return F.when(last == 0, before).otherwise(F.concat(before, F.array(last)))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", marks: tuple[str, str, str] = MARKS,
                   seed: int = SEED, cut_percent: int = CUT_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """(doc_id, n_lines, form, prefix_chars, middle_chars, output) of each row.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``: the text as it is, with no cuts (NULL).  Empty texts,
    those that hold one of the marks, and those not drawn stay plain.  All draws
    come from a hash of seed and id, so reruns and repeated rows agree; rows
    without an id draw alike.  A null text counts as empty.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]
    rows = rows.select("doc_id", "text", _line_widths(F.col("text")).alias("widths"), F.array(*draw).alias("draw"))
    n_lines = F.size("widths").cast("bigint")
    ranks = [F.col("draw")[i] % (n_lines + 1) for i in range(2)]
    rows = rows.select("doc_id", "text", "draw", n_lines.alias("n_lines"), _cut_places("widths", F.least(*ranks), F.greatest(*ranks)).alias("cut"))

    marked = [F.contains("text", F.lit(mark)) for mark in marks]
    plain = (F.col("text") == "") | marked[0] | marked[1] | marked[2] | (F.col("draw")[2] % 100 >= cut_percent)
    form = F.when(plain, "plain").when(F.col("draw")[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    first, second = F.col("cut.first"), F.col("cut.second")
    rows = rows.select("doc_id", "n_lines", "text", form.alias("form"), first.alias("first"), (second - first).alias("between"))
    start, length = F.col("first").cast("int"), F.col("between").cast("int")
    prefix = F.concat(F.lit(marks[0]), F.substr("text", F.lit(1), start))
    suffix = F.concat(F.lit(marks[1]), F.substr("text", start + length + 1))
    middle = F.concat(F.lit(marks[2]), F.substr("text", start + 1, length))
    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle))
    cut = F.col("form") != "plain"
    return rows.select("doc_id", "n_lines", "form", F.when(cut, F.col("first")).alias("prefix_chars"), F.when(cut, F.col("between")).alias("middle_chars"), output.alias("output"))


def restored_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that `fill_in_middle` made an output from."""
    parts = F.split(output, "|".join(map(re.escape, marks)))
    psm, spm = F.concat(parts[1], parts[3], parts[2]), F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)


def document_middles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's cuts, with digests of the training text and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return made.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
