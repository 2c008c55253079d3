"""Source mixing against plain restatements of its targets and rates.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

import pytest

from meteoform.llm.source_mix import document_mix, mix_sources, share_out, source_tilts

SCHEMA = "doc_id bigint, text string, source string, size string, copies string"


def expected_targets(sizes: dict, weights=(3, 1, 2), percent: int = 150, most: int = 2) -> dict:
    order = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {x: weights[i % len(weights)] for i, x in enumerate(order)}
    left, targets, open_ = sum(sizes.values()) * percent / 100, {}, set(order)
    while open_:
        level = left / sum(weight[x] for x in open_)
        full = {x for x in open_ if weight[x] * level >= most * sizes[x]}
        if not full:
            return targets | {x: weight[x] * level for x in open_}
        targets |= {x: most * sizes[x] for x in full}
        left, open_ = left - sum(targets[x] for x in full), open_ - full
    return targets


def check(found: list, texts: dict, sources: dict) -> None:
    sizes, totals, taken = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in texts.items()}, defaultdict(int), defaultdict(int)
    for i, size in sizes.items():
        totals[sources[i]] += size
    targets = expected_targets(totals)
    smallest = {s: min([sizes[i] for i in sizes if sources[i] == s and sizes[i]] or [0]) for s in totals}
    assert len(found) == len(texts)
    for r in found:
        assert (r.size, r.source_size) == (sizes[r.doc_id], totals[sources[r.doc_id]])
        assert math.isclose(r.target, targets[sources[r.doc_id]], abs_tol=1e-6)
        assert 0 <= r.taken <= 2 * r.size
        taken[sources[r.doc_id]] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(smallest[source] + 1, 0.01 * target), source


def test_targets_and_totals(spark):
    rng = random.Random(5)
    sources = ["a", "b", "", None, "z", "東", "hot"]
    rows = []
    for i in range(3_000):
        words = rng.choice([0, 1, 7, 40]) if i % 50 else 4_000
        rows.append((i, " \t".join(["w"] * words) if words else rng.choice([None, "", " \n"]), "hot" if i % 3 else rng.choice(sources), "x", "y"))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    mixed = [mix_sources(docs.repartition(n)).selectExpr("doc_id", "size", "source_size", "target", "size * copies as taken") for n in (2, 7)]
    found = mixed[0].collect()
    check(found, {r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows})
    assert sorted(found) == sorted(mixed[1].collect())


def test_all_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()
    check(document_mix(spark, f"{data_root}/sf0.01").collect(), {r.doc_id: r.text for r in docs}, {r.doc_id: r.source for r in docs})


def test_odd_tables(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = spark.createDataFrame([(1, None, None, "", ""), (None, "", "a", "", "")], SCHEMA)
    assert [r.copies for r in mix_sources(blank).collect()] == [0, 0]
    repeated = spark.createDataFrame([(1, "a b c", "a", "", "")] * 4 + [(None, "d", "b", "", "")], SCHEMA)
    assert sum(r.copies * r.size for r in mix_sources(repeated).collect()) in range(17, 22)


@pytest.mark.parametrize("share", [0.05, 0.6, 1.0, 1.4, 1.97, 2.0])
def test_rates_solve_the_balance(spark, share):
    sizes = {1: 900, 12: 300, 150: 80, 9_000: 2, 40_000: 1}
    total = sum(size * n for size, n in sizes.items())
    cells = spark.createDataFrame([("s", size, n) for size, n in sizes.items()], "source string, size bigint, n bigint")
    row = source_tilts(cells, spark.createDataFrame([("s", total, total * share)], "source string, size bigint, target double")).head()
    taken = sum(n * size * min(2, math.exp(min(1, row.tilt * size / row.largest))) for size, n in sizes.items())
    assert abs(taken - share * total) <= 0.51


def test_full_sources_pass_on_their_excess(spark):
    sizes = {"a": 10, "b": 1_000, "c": 0, "d": 500, "e": 40}
    rows = [(s, size, float((3, 1, 2)[i % 3])) for i, (s, size) in enumerate(sizes.items())]
    found = share_out(spark.createDataFrame(rows, "source string, size bigint, weight double"), 1.5 * sum(sizes.values())).collect()
    assert {r.source: r.target for r in found} == pytest.approx(expected_targets(sizes))
