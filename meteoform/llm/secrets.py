"""Secret scans: fixed patterns, and values named as credentials that would be hard to guess.

The second part estimates how many guesses a value takes: it is cut into
common words, dates, repeats, keyboard walks or alphabetic runs, and characters
to be tried one by one, whichever way is cheapest in total.  A placeholder such
as ``changeme123`` stays cheap, a generated key does not.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import log2

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "guess")

#: Names after which a value counts as a credential.
CREDENTIAL = re.compile(
    r"""(?:password|passwort|passwd|passphrase|passcode|pwd|secret|token|credentials?|api[_-]?key|access[_-]?key|private[_-]?key|auth|kennwort|contraseña|mot de passe)"""
    r"""["']?[ \t]*(?:=>|:=|[:=])[ \t]*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']+))""", re.I)
#: A text without any of these, in lower case, has no credential name.
HINTS = ("pass", "pwd", "secret", "token", "credential", "key", "auth", "kennwort", "contrase")
#: Bits from which a value counts as a secret.
LEAST_BITS = 40.0

#: Words often found in passwords and placeholders, the commonest first.
COMMON_WORDS = (
    "password", "admin", "test", "user", "example", "secret", "changeme", "default", "root", "login", "welcome", "letmein",
    "monkey", "dragon", "master", "love", "hello", "sunshine", "princess", "football", "baseball", "shadow", "superman",
    "iloveyou", "trustno", "guest", "server", "token", "your", "here", "none", "null", "true", "false", "demo", "sample",
    "placeholder", "redacted", "hidden", "string", "value", "key", "pass", "word", "the", "and", "for", "not", "my", "new",
    "config", "database", "mysql", "postgres", "oracle", "system", "manager", "public", "private", "access", "api", "dummy",
    "summer", "winter", "spring", "autumn", "computer", "internet", "service", "account", "passwort", "geheim", "hallo",
)
KEYBOARD = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "qwertz", "azerty", "abcdefghijklmnopqrstuvwxyz")
_NEXT = {(a, b) for row in KEYBOARD for x in (row, row[::-1]) for a, b in zip(x, x[1:])}
_LEET = str.maketrans("01345$@7", "oleassat")
_RANK = {word: rank for rank, word in enumerate(COMMON_WORDS, 2)}
_LONGEST = max(map(len, COMMON_WORDS))
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|(?:0?[1-9]|[12]\d|3[01])[-/.](?:0?[1-9]|1[0-2])[-/.](?:19|20)?\d\d")
_REPEAT = re.compile(r"(.{1,8}?)\1+", re.S)


def _alphabet_bits(value: str) -> float:
    """Bits of one character if each is tried from the classes that the value uses."""
    if re.fullmatch("[0-9a-f]+", value) and re.search("[a-f]", value):
        return 4.0
    size = 26 * bool(re.search("[a-z]", value)) + 26 * bool(re.search("[A-Z]", value)) + 10 * bool(re.search("[0-9]", value))
    return log2(size + 33 * bool(re.search("[^A-Za-z0-9]", value)))


def guess_bits(value: str, enough: float = float("inf")) -> float:
    """Logarithm of the guesses that the cheapest cut of the value takes; the search ends once it is ``enough``."""
    lower = value.lower()
    plain = lower.translate(_LEET)
    each = _alphabet_bits(value) if value else 0.0
    cost = [0.0] + [float("inf")] * len(value)
    walk = 0  # end of the walk that was last entered
    stretches: dict[int, int] = {}  # by a repeat's length: where the text stops repeating
    cheap = 0  # the last place reached for less than enough
    for i in range(len(value)):
        if i > cheap:
            return enough

        def reach(end: int, bits: float) -> None:
            nonlocal cheap
            cost[end] = min(cost[end], cost[i] + bits)
            if cost[end] < enough:
                cheap = max(cheap, end)

        reach(i + 1, each)
        for end in range(i + 2, min(len(value), i + _LONGEST) + 1):
            if plain[i:end] in _RANK or lower[i:end] in _RANK:
                changed = (value[i:end] != lower[i:end]) + (lower[i:end] not in _RANK)
                reach(end, 1 + log2(_RANK.get(lower[i:end]) or _RANK[plain[i:end]]) + 2 * changed)
        if date := _DATE.match(value, i):
            reach(date.end(), 7.0 if len(date[0]) == 4 else 15.5)
        if repeat := _REPEAT.match(value, i, i + 256):
            unit = len(repeat[1])
            end = max(stretches.get(unit, 0), i + unit)
            while end < len(value) and value[end] == value[end - unit]:
                end += 1
            stretches[unit] = end
            end = i + (end - i) // unit * unit
            reach(end, each * unit + log2((end - i) // unit) + 1)
        if i >= walk:
            walk = i + 1
            while walk < len(value) and (lower[walk - 1], lower[walk]) in _NEXT:
                walk += 1
            if walk - i >= 3:
                reach(walk, 6 + log2(walk - i))
    return cost[-1]


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind as a position in KINDS, end) of each span, in this order."""
    found = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    lower = text.lower()
    if any(hint in lower for hint in HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
        for m in CREDENTIAL.finditer(text):
            if guess_bits(m[m.lastindex], LEAST_BITS) >= LEAST_BITS:
                found.append((m.start(m.lastindex), 3, m.end(m.lastindex)))
    return sorted(found)


def name_spans(spans: list[tuple[int, int, int]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: counts and a digest of the pattern spans, and all spans, those hard to guess included.

    Spans read kind:start:end in characters, end exclusive.  A null text counts as empty.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_secrets(text or "") for text in batch["text"]]
            base = [[span for span in spans if span[1] < 3] for spans in found]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                **{f"n_{KINDS[kind]}": [sum(span[1] == kind for span in spans) for spans in base] for kind in range(3)},
                "base_sha256": [hashlib.sha256(name_spans(spans, KINDS).encode()).hexdigest() for spans in base],
                "spans": [name_spans(spans, KINDS) for spans in found],
            })

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInPandas(
        scan, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scan_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
