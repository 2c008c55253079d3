"""Word hashing: what it holds in memory."""

import tracemalloc

import pyarrow as pa

from meteoform.llm import words


def test_hashing_large_texts_takes_little_memory(monkeypatch):
    # Made-up texts, 8 MB in all.
    texts = pa.RecordBatch.from_arrays([pa.array([f"word{i} and {i * 7} more " * 400 for i in range(1000)])], names=["text"])
    monkeypatch.setattr(words, "_powers", {})
    tracemalloc.start()
    try:
        counts = [len(words.hash_words(part["text"])[0]) for part in words.slices(texts, "text")]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(counts) == 4 * 400 * 1000
    assert peak < 64 << 20, peak
