"""Fill-in-the-middle texts against a plain restatement of the rules.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from pyspark.sql import functions as F

from meteoform.llm.fill_in_middle import SkipList, document_middles, fill_in_middle, restored_text

TEXTS = [None, "", "\n", "\n\n\n", "one line", "one line\n", "a\r\nb\n\nc", "naïve 東京\n😀😀\nend", "has <P> inside\nb", "<M>", "a <S", "x" * 300_000,
         "\n".join("line %d" % i for i in range(5_000)), "<\nP>\n<S\n>"]


def expected(doc_id: int | None, text: str | None, cut_percent: int = 100) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= cut_percent:
        return len(lines), "plain", None, None, text
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("cut_percent", [100, 40])
def test_equals_the_plain_rules(spark, cut_percent):
    rows = [(i + 100 * j, text, "x", 1) for i, text in enumerate(TEXTS) for j in range(4)] + [(None, "no id\nb", "x", 1), (5, "one line\n", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, output string, n_lines int").repartition(3)
    made = fill_in_middle(docs, cut_percent=cut_percent)
    found = made.select("*", restored_text(F.col("output"), F.col("form")).alias("restored")).collect()
    want = [(i, *expected(i, text, cut_percent), text or "") for i, text, *_ in rows]
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


def test_no_rows(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_skip_list_reaches_every_rank():
    rng = random.Random(3)
    for size in (0, 1, 15, 16, 17, 255, 256, 257, 5000):
        widths = np.array([rng.randrange(9) for _ in range(size)], dtype=np.int64)
        lanes = SkipList(widths)
        sums = [0, *np.cumsum(widths).tolist()]
        assert [lanes.place(rank) for rank in range(size + 1)] == sums


def test_all_documents(spark, small):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    found = document_middles(spark, small).collect()
    assert len(found) == len(docs)
    for r in found:
        n, form, prefix, middle, output = expected(r.doc_id, docs[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((docs[r.doc_id] or "").encode()).hexdigest()
