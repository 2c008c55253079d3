"""Personal data: fixed patterns, and what a semi-Markov random field finds besides.

The field learns from the patterns' own matches in a bounded sample of the
corpus, with broken copies as counterexamples, and from made-up phone numbers in
national notation among dates, versions, amounts and other numbers.  So it also
finds numbers that the strict patterns miss, such as those without ``+``.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from meteoform.llm.secrets import name_spans
from meteoform.llm.segments import SegmentModel, luhn

KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Neighbouring words that each have a digit or an at sign.  It begins with a word, so no long word is searched twice.
_WINDOW = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*(?:[ \t]+[^\s0-9@]*[0-9@]\S*)*")

#: Documents that the field learns from, about.
LEARN_FROM = 4_000
#: Distinct windows that it learns from, at most.
LEARN_WINDOWS = 150


def _digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def match_patterns(text: str) -> list[tuple[int, int, int]]:
    """(start, kind as a position in KINDS, end) of each pattern match, in this order."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        # What may stand before the sign reaches back to the last other character, but not into the last address.
        start = at
        while start > free and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = _DOMAIN.match(text, at)
        if domain and start < at:
            free = domain.end()
            found.append((start, 0, free))
        at = text.find("@", max(at + 1, free))
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(int(x[-4:]) < 256 and not x[:-4].strip("0") for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _examples(texts: Iterator[str]) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Distinct kinds of windows with their entities, and broken copies without."""
    examples = {}
    for text in texts:
        spans = match_patterns(text)
        for window in _WINDOW.finditer(text):
            inside = [(a - window.start(), kind, b - window.start()) for a, kind, b in spans if window.start() <= a and b <= window.end()]
            mask = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]", "9", window[0][:200]))
            if len(window[0]) > 200 or (mask, len(inside)) in examples:
                continue
            if len(examples) >= LEARN_WINDOWS:
                return list(examples.values())
            examples[mask, len(inside)] = (window[0], inside)
            for a, kind, b in inside if len(inside) == 1 else ():
                if kind == 2:
                    examples[mask, -1] = (window[0][:b - 1] + str((int(window[0][b - 1]) + 1) % 10) + window[0][b:], [])
                elif kind == 1:
                    examples[mask, -1] = (window[0][:a] + "9" + window[0][a:].replace(".", "99.", 1), [])
    return list(examples.values())


#: Phone numbers in national notation (9 stands for any digit), and numbers that are none.
PHONE_SHAPES = (
    "999-999-9999", "(999) 999-9999", "999.999.9999", "999 999 9999", "1-999-999-9999", "(999)999-9999", "0999 9999999", "0999/9999999",
    "0999 999 9999", "09999 999999", "099 99 99 99 99", "09 99 99 99 99", "09.99.99.99.99", "0999-9999999", "(099) 9999 9999", "09999-999999",
)
OTHER_SHAPES = (
    "2099-09-19", "19.09.2019", "19/09/2019", "2019-09-19 19:29", "19:29:39", "9.9.9", "9.19.9", "v9.9.99", "9,999.99", "$9,999,999", "99.99%", "1999-2019",
    "99999", "9999999", "9999999999", "999999999999", "99 999 999", "9 999 999 999", "999-9", "99-99", "#99999", "9.999.999", "999x999", "99/99", "978-9-99-999999-9",
    "9999-9999-9999", "999 99 9", "99.9999, 99.9999", "2019 2029 2039", "9e99", "A9-9999-99", "ISO 9999-9:2019", "99:99-99:99", "9999/99/99 99:99:99",
)


def made_examples(seed: int = 5, copies: int = 4) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Windows with made-up numbers of these shapes, alone and beside words with digits."""
    rng = random.Random(seed)

    def filled(shape: str) -> str:
        return re.sub("9", lambda _: rng.choice("0123456789"), shape)

    examples = []
    for shape in (*PHONE_SHAPES, *OTHER_SHAPES):
        for i in range(copies):
            before, number, after = ("", "7b ", "", "2: ")[i % 4], filled(shape), ("", "", ".", ",")[i % 4]
            span = [(len(before), KINDS.index("phone"), len(before) + len(number))] if shape in PHONE_SHAPES else []
            examples.append((before + number + after, span))
    return examples


def learn_segments(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", documents: int = LEARN_FROM) -> SegmentModel:
    """Fit the field on about ``documents`` documents that have a digit or an at sign, chosen by a hash of their id."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    share = documents / max(1, texts.select("id").count())
    chosen = texts.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).where(F.col("text").rlike("[0-9@]"))
    # Only the windows travel, with what stands around them left out.
    windows = chosen.select(F.xxhash64("id").alias("id"), F.explode(F.regexp_extract_all("text", F.lit(rf"({_WINDOW.pattern})"))).alias("window"))
    rows = windows.where("length(window) <= 200").orderBy("id", "window").limit(documents).collect()
    return SegmentModel(KINDS).fit(_examples(row.window for row in rows) + made_examples())


def find_personal_data(text: str, model: SegmentModel) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The pattern matches, and the field's entities that overlap none of them."""
    base = match_patterns(text)
    # Matches are blanked out, so that no window reaches into one and every position stays.
    parts, at = [], 0
    for start, _, end in base:
        parts += [text[at:start], "\n" * (end - max(at, start))]
        at = max(at, end)
    rest = "".join(parts) + text[at:]
    return base, [(window.start() + a, kind, window.start() + b) for window in _WINDOW.finditer(rest) for a, kind, b in model.decode(window[0])]


def scan_personal_data(docs: DataFrame, model: SegmentModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: counts and a digest of the pattern matches, and all spans, the field's included.

    Spans read kind:start:end in characters, end exclusive.  A null text counts as empty.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_personal_data(text or "", model) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                **{f"n_{name}": [sum(span[1] == kind for span in base) for base, _ in found] for kind, name in enumerate(KINDS)},
                "base_sha256": [hashlib.sha256(name_spans(base, KINDS).encode()).hexdigest() for base, _ in found],
                "spans": [name_spans(sorted(base + more), KINDS) for base, more in found],
            })

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInPandas(
        scan, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string")


def mask_personal_data(docs: DataFrame, model: SegmentModel, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with each span of personal data replaced by its kind in brackets."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        def masked(text: str | None) -> str | None:
            if text is None:
                return None
            parts, at = [], 0
            for start, kind, end in sorted(sum(find_personal_data(text, model), [])):
                if start >= at:
                    parts += [text[at:start], f"[{KINDS[kind]}]"]
                at = max(at, end)
            return "".join(parts) + text[at:]
        return texts.map(masked, na_action=None)

    return docs.withColumn(text_col, mask(F.col(text_col)))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return scan_personal_data(docs, learn_segments(docs))
