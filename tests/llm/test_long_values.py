"""Values without an end in sight, and what the learned parts find.  All numbers and credentials are made up for the tests."""

from __future__ import annotations

import random
import time
from math import log2

import pytest

from meteoform.llm.personal_data import KINDS, PHONE_SHAPES, find_personal_data, made_examples
from meteoform.llm.secrets import find_secrets, guess_bits
from meteoform.llm.segments import SegmentModel


@pytest.fixture(scope="module")
def model():
    return SegmentModel(KINDS).fit(made_examples())


@pytest.mark.parametrize("text", ["東" * 1_000_000, "a" * 1_000_000 + "1", "ab1" * 100_000, " " * 1_000_000, "a-" * 300_000 + "@"], ids=["no digit", "one digit", "mixed", "blank", "marks"])
def test_unbroken_texts_take_seconds(model, text):
    start = time.process_time()
    find_personal_data(text, model)
    assert time.process_time() - start < 60


@pytest.mark.parametrize("value", ["a" * 1_000_000, "ab" * 500_000, "".join(random.Random(1).choices("abcdefghij0123456789XYZ", k=1_000_000))], ids=["one letter", "two letters", "random"])
def test_long_credentials_take_seconds(value):
    start = time.process_time()
    find_secrets(f"secret={value}")
    assert time.process_time() - start < 60


def test_repeats_cost_as_their_shortest_unit():
    assert guess_bits("xyx" * 40) == pytest.approx(3 * log2(26) + log2(40) + 1)
    assert guess_bits("q" * 50 + "w") <= log2(26) * 2 + log2(50) + 1
    assert guess_bits("kX9#vQ2!mZ7&", 40) == 40 <= guess_bits("kX9#vQ2!mZ7&")


def test_phones_in_national_notation_are_found(model):
    rng = random.Random(77)
    found = 0
    for shape in PHONE_SHAPES * 5:
        number = "".join(rng.choice("123456789") if x == "9" else x for x in shape)
        text = f"call {number} today"
        found += [(5, KINDS.index("phone"), 5 + len(number))] == sum(find_personal_data(text, model), [])
    assert found >= 0.9 * 5 * len(PHONE_SHAPES)
    for number in ("555-123-4567", "0171 2345678"):
        assert sum(find_personal_data(f"call {number} today", model), []) == [(5, 3, 5 + len(number))]


@pytest.mark.parametrize("text", ["on 2021-03-04 at 10:30", "version 3.10.12 of 2023", "costs $1,234,567.89", "from 1990-1995", "order 1234567890", "pages 12-15 and 220", "1 200 300 people", "ISBN 978-3-16-148410-0"])
def test_other_numbers_are_left_alone(model, text):
    assert find_personal_data(text, model) == ([], [])


def test_decoding_equals_all_cuts(model):
    def best(text: str) -> float:
        edges, segments = model._segments(text)
        after = [0.0] * len(edges)
        for i in range(len(edges) - 2, -1, -1):
            after[i] = max([after[i + 1], *(float(model._scores(features).max()) + after[b] for a, b, features in segments if a == i)])
        return after[0]

    for text, _ in made_examples(seed=9, copies=1):
        edges, segments = model._segments(text)
        scores = {(edges[a], edges[b]): model._scores(features) for a, b, features in segments}
        taken = model.decode(text)
        assert all(a[2] <= b[0] for a, b in zip(taken, taken[1:]))
        assert sum(float(scores[a, b][kind]) for a, kind, b in taken) == pytest.approx(best(text))
