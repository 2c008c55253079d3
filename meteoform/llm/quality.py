"""Quality rules: fixed rules on repetition, and cuts that follow each language and source.

How many symbols or capitals are usual depends on the language and the source.
So each measure is sketched per language and source, the sketches of a
language are merged with even weights, and a document goes if it stands far
above the upper quartile of its kind.  A source with much junk would raise its
own cut, so its language bounds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from meteoform.operators.keys import bounded_broadcast
from meteoform.session import checkpoint_root

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 5
#: With so many documents in a language, a source's own cut weighs as much as that of the language.
EVEN_DOCUMENTS = 200
#: Evenly spaced quantiles by which a source counts in its language, whatever its size.
POINTS = 64
#: The share of a source's documents, at least, that is taken to be free of junk: the highest of them shows its usual level.
CLEAN = 0.1
#: A cut lies this many interquartile ranges above the upper quartile, plus this slack for each measure.
RANGES = 3.0
SLACK = {"symbol_share": 0.03, "capital_share": 0.1}


def window_hashes(hashes: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words, from the words' own hashes; null if there are fewer words.

    ``hashes`` should be a plain column, since each run looks into it.
    """
    runs = F.transform(hashes, lambda first, at: F.xxhash64(first, *[F.get(hashes, at + i) for i in range(1, width)]))
    return F.when(F.size(hashes) >= width, F.slice(runs, 1, F.size(hashes) - (width - 1)))


def _repeated_places(places: Column) -> Column:
    """From (window, at) sorted by window: where windows start that occur more than once."""
    def again(place: Column, i: Column) -> Column:
        return F.get(places, i - 1)["window"].eqNullSafe(place["window"]) | F.get(places, i + 1)["window"].eqNullSafe(place["window"])
    return F.sort_array(F.transform(F.filter(places, again), lambda place: place["at"]))


def _covered_words(starts: Column) -> Column:
    """Words in any of the windows that start at these places."""
    own = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW_WORDS))))
    return F.coalesce(F.aggregate(own, F.lit(0), lambda total, words: total + words), F.lit(0))


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed != "", F.split(trimmed, r"[ \t-\r]+")).otherwise(F.array().cast("array<string>"))


def count_features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The given rows with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words in a struct ``counts``.

    Words are runs of anything but ASCII white space.  Duplicate lines equal an
    earlier line that has a word; repeated words stand in a five-word window
    that the text has twice or more.  A null text has none.
    """
    # One step per column that the next one uses several times, so that each is computed once.
    kept = F.struct(*docs.columns).alias("_row")
    lines = F.filter(F.split(_text(text_col), "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    rows = docs.select(kept, _words(_text(text_col)).alias("words"), lines.alias("lines"), F.regexp_count(_text(text_col), F.lit(SYMBOLS)).alias("symbols"))
    rows = rows.select("_row", "symbols", F.size("words").alias("n"), F.length(F.array_join("words", "")).alias("chars"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).alias("dup"), F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    rows = rows.withColumn("windows", window_hashes(F.col("hashes"), WINDOW_WORDS)).drop("hashes")
    # Most texts repeat no window and skip the sort.
    places = F.sort_array(F.transform("windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
    rows = rows.withColumn("places", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), places))
    rows = rows.withColumn("starts", _repeated_places(F.col("places")))
    names = {"n_words": "n", "word_chars": "chars", "n_symbols": "symbols", "n_dup_lines": "dup"}
    counts = F.struct(*[F.col(c).cast("bigint").alias(name) for name, c in names.items()], _covered_words(F.col("starts")).cast("bigint").alias("n_repeat_words"))
    # Past an explode, a later filter on the counts cannot make Spark compute them again within each other.
    return rows.select("_row.*", F.explode_outer(F.array(counts)).alias("counts"))


def measures(text_col: str = "text") -> list[Column]:
    """The shares of symbols and of capitals in a text's characters; null for an empty text."""
    text = _text(text_col)
    length = F.length(text)
    return [F.when(length > 0, F.regexp_count(text, F.lit(SYMBOLS)) / length).alias("symbol_share"),
            F.when(length > 0, 1 - F.length(F.regexp_replace(text, r"\p{Lu}+", "")) / length).alias("capital_share")]


def _quantile(sketch: Column, rank: Column) -> Column:
    """The value at a rank, or an array for an array of ranks; null for an empty sketch."""
    return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, rank))


def learn_cuts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Per language and source (null is a value of its own): the cut of each measure."""
    rows = docs.select(F.col(lang_col).alias("cut_lang"), F.col(source_col).alias("cut_source"), *measures(text_col))
    sketches = rows.groupBy("cut_lang", "cut_source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(name).alias(name) for name in SLACK])
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    points = [_quantile(F.col(name), ranks).alias(name) for name in SLACK]
    # A source with fewer documents than points has one point for each, spread over the ranks.
    even = sketches.select("cut_lang", "n", F.posexplode(F.arrays_zip(*points)).alias("at", "point")).where(
        F.floor((F.col("at") + 1) * F.least("n", F.lit(POINTS)) / POINTS) > F.floor(F.col("at") * F.least("n", F.lit(POINTS)) / POINTS))
    merged = even.groupBy("cut_lang").agg(*[F.kll_sketch_agg_double(f"point.{name}").alias(f"all_{name}") for name in SLACK])
    both = sketches.join(merged.withColumnRenamed("cut_lang", "all_lang"), F.col("cut_lang").eqNullSafe(F.col("all_lang")))

    def usual(sketch: Column, name: str) -> Column:
        low, high = (_quantile(sketch, F.lit(q)) for q in (0.25, 0.75))
        return high + RANGES * (high - low) + SLACK[name]

    def cut(name: str) -> Column:
        own, whole = F.col(name), F.col(f"all_{name}")
        weight = F.col("n") / (F.col("n") + EVEN_DOCUMENTS)
        # A source whose cleanest documents stand higher than usual is of another kind, up to a limit.
        lift = F.least(F.greatest(_quantile(own, F.lit(CLEAN)) - _quantile(whole, F.lit(CLEAN)), F.lit(0.0)), F.lit(SLACK[name]))
        bound = usual(whole, name) + (1 + RANGES) * lift
        return F.least(weight * usual(own, name) + (1 - weight) * usual(whole, name), bound).alias(f"cut_{name}")

    return both.select("cut_lang", "cut_source", *map(cut, SLACK))


def judge_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The given rows with ``counts``, base_failed and kept.

    A document fails the fixed rules with fewer than ten words, or if more than
    a fifth of its words are repeated.  It is kept if it passes them and no
    measure lies above the cut of its language and source.  Columns that
    already have one of the new names are replaced.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("counts", "base_failed", "kept")
    cuts = learn_cuts(docs, text_col, lang_col, source_col).checkpoint()
    rows = count_features(docs.select("*", F.struct(*measures(text_col)).alias("_measures")), text_col)
    rows = rows.join(bounded_broadcast(cuts), F.col(lang_col).eqNullSafe(F.col("cut_lang")) & F.col(source_col).eqNullSafe(F.col("cut_source")), "left")
    failed = (F.col("counts.n_words") < 10) | (100 * F.col("counts.n_repeat_words") > 20 * F.col("counts.n_words"))
    above = [F.coalesce(F.col(f"_measures.{name}") > F.col(f"cut_{name}"), F.lit(False)) for name in SLACK]
    kept = ~failed
    for over in above:
        kept &= ~over
    return rows.select(*docs.columns, "counts", failed.alias("base_failed"), kept.alias("kept"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of (text, lang, source, ...) that are kept, with all their columns."""
    rows = docs.select("text", "lang", "source", F.struct("*").alias("document"))
    return judge_documents(rows).where("kept").select("document.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return judge_documents(docs).select("doc_id", "counts.*", "base_failed", "kept")
