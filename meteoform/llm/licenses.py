"""License scans: exact phrases, and text blocks that contain most of a license notice.

The second part is a set-similarity join of text blocks with notice templates.
A block is a run of words somewhat longer than the template, across line
breaks.  Template words are ordered by their frequency in the corpus.  A text
that has such a block has at least one of the template's few rarest words
(prefix filter), at least as many words as required (length filter), and enough
template words from the first one found onwards (positional filter); in texts
that pass, the blocks are verified word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from meteoform.llm.words import NOT_ALPHANUMERIC, hash_words, slices

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Usual notices and the label of each.
TEMPLATES = {
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
    "This library is free software under the terms of the GNU Lesser General Public License": "lgpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl-2",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "All rights reserved": "all-rights-reserved",
}
#: Words that tell licenses apart: a block must have those of its template.
NAMES = "mit apache 2 gnu general 3 lesser mozilla attribution cc nc noncommercial"
#: Words that make another license of one: a block must not have them unless its template does.
QUALIFIERS = "lesser affero nc noncommercial sharealike noderivatives noderivs"
#: Share of a template's distinct words that a block must have, and of the block's words that the template fills.
CONTAINMENT = 0.8

SCHEMA = ("doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
          "base_labels string, labels string, score double")


def _hashes(texts) -> list[np.ndarray]:
    words, first = hash_words(pa.array(list(texts), pa.string()), NOT_ALPHANUMERIC)
    return np.split(words, first[1:-1])


def count_words(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often each of the given words (ascending hashes) occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                found, _ = hash_words(part["text"], NOT_ALPHANUMERIC)
                at = np.minimum(np.searchsorted(words, found), len(words) - 1)
                total += np.bincount(at[words[at] == found], minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(words)), pa.int32()), pa.array(total)], names=["word", "n"])

    counts = np.zeros(len(words), dtype=np.int64)
    for row in docs.select("text").mapInArrow(count, "word int, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row.word] = row.n
    return counts


class TemplateIndex:
    """The templates' words, rarest first, and their prefixes."""

    def __init__(self, templates: list[np.ndarray], labels: list[str], words: np.ndarray, counts: np.ndarray, share: float):
        rank = np.empty(len(words), dtype=np.int64)
        rank[np.lexsort((words, counts))] = np.arange(len(words))
        self.words, self.rank, self.labels = words, rank, labels
        self.sets = [np.unique(rank[np.searchsorted(words, own)]) for own in templates]
        self.spans = [math.ceil(len(own) / share - 1e-9) for own in templates]
        self.least = [math.ceil(share * len(own) - 1e-9) for own in self.sets]
        self.prefixes = [own[:len(own) - least + 1] for own, least in zip(self.sets, self.least)]
        names, qualifiers = (rank[np.searchsorted(words, own)] for own in _hashes([NAMES, QUALIFIERS]))
        self.names = [np.intersect1d(own, names) for own in self.sets]
        self.barred = [np.setdiff1d(qualifiers, own) for own in self.sets]
        self.leading = np.zeros(len(words), dtype=bool)
        self.leading[np.concatenate(self.prefixes)] = True

    def search(self, found: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(text, template, containment) for each text whose words, found[first[i]:first[i+1]], have a block that meets the threshold."""
        at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        known = np.flatnonzero(self.words[at] == found)
        ranks = self.rank[at[known]]
        texts = np.searchsorted(first, known[self.leading[ranks]], side="right") - 1
        for text in np.unique(texts).tolist():
            inside = slice(*np.searchsorted(known, first[text:text + 2]))
            has = np.zeros(len(self.words), dtype=bool)
            has[ranks[inside]] = True
            for i, (words, least, prefix) in enumerate(zip(self.sets, self.least, self.prefixes)):
                if first[text + 1] - first[text] < least or not has[self.names[i]].all():
                    continue
                start = np.flatnonzero(has[prefix])
                if not len(start) or has[words[start[0]:]].sum() < least:
                    continue
                shared = self._most_shared(i, known[inside], ranks[inside])
                if shared >= least:
                    yield text, i, shared / len(words)

    def _most_shared(self, i: int, places: np.ndarray, ranks: np.ndarray) -> int:
        """The most distinct words of template i in one block that has its names and no barred word; 0 if there is none."""
        kind = np.zeros(len(self.words), dtype=np.int8)
        kind[self.sets[i]], kind[self.names[i]], kind[self.barred[i]] = 1, 2, -1
        used = kind[ranks] != 0
        places, ranks = places[used], ranks[used]
        kinds = kind[ranks]
        # Where the same word stood before: a block counts a word only if that lies outside.
        order = np.argsort(ranks, kind="stable")
        before = np.full(len(ranks), -1)
        same = ranks[order[1:]] == ranks[order[:-1]]
        before[order[1:][same]] = order[:-1][same]
        starts = np.arange(len(places))
        shared, names, open_ = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64), np.ones(len(places), bool)
        most = 0
        for step in range(self.spans[i]):
            at = np.minimum(starts + step, len(places) - 1)
            open_ &= (starts + step < len(places)) & (places[at] - places < self.spans[i]) & (kinds[at] >= 0)
            if not open_.any():
                break
            new = open_ & (before[at] < starts)
            shared += new
            names += new & (kinds[at] == 2)
            most = max(most, int(shared[names == len(self.names[i])].max(initial=0)))
        return most


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES,
                  templates: dict[str, str] = TEMPLATES, share: float = CONTAINMENT) -> DataFrame:
    """Per document: its words, the places of the phrases, their labels and those of contained templates.

    Words are runs of digits, letters and non-ASCII characters, A-Z
    lower-cased; places are word positions from 0.  base_labels has the
    phrases' labels, labels the templates' too, both sorted.  Line breaks do not matter.  score is the best
    containment found, 1 for a phrase, else 0.  A null text counts as empty.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    searched = list(zip(_hashes(phrases), phrases.values()))
    notices = _hashes(templates)
    words = np.unique(np.concatenate([*notices, *_hashes([NAMES, QUALIFIERS])]))
    index = TemplateIndex(notices, list(templates.values()), words, count_words(docs, words), share)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, begin = hash_words(part["text"], NOT_ALPHANUMERIC)
                places, base, labels = [[] for _ in range(len(part))], [set() for _ in range(len(part))], [set() for _ in range(len(part))]
                score = np.zeros(len(part))
                for phrase, label in searched:
                    at = np.flatnonzero(found[:len(found) - len(phrase) + 1] == phrase[0]) if len(found) >= len(phrase) else np.zeros(0, np.int64)
                    for i in range(1, len(phrase)):
                        at = at[found[at + i] == phrase[i]]
                    doc = np.searchsorted(begin, at, side="right") - 1
                    for d, place in zip(doc.tolist(), at.tolist()):
                        if place + len(phrase) <= begin[d + 1]:
                            places[d].append(place - int(begin[d]))
                            base[d].add(label)
                            score[d] = 1.0
                for d, i, contained in index.search(found, begin):
                    labels[d].add(index.labels[i])
                    score[d] = max(score[d], contained)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array(np.diff(begin)), pa.array([len(x) for x in places], pa.int64()),
                    pa.array([min(x, default=None) for x in places], pa.int64()), pa.array([max(x, default=None) for x in places], pa.int64()),
                    pa.array([",".join(sorted(x)) for x in base], pa.string()),
                    pa.array([",".join(sorted(x | y)) for x, y in zip(base, labels)], pa.string()), pa.array(score),
                ], names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.mapInArrow(scan, SCHEMA)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
