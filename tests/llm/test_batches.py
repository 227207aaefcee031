import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pollscope.llm import batches


def test_iter_slices_limits_size_without_splitting_texts():
    texts = ["aaaa", "", "bbbbbbb", "c" * 35, None, "d"]
    actual = [
        batch.to_pylist()
        for batch in batches.iter_slices(
            [pa.array(texts), pa.array([], pa.string())], 10
        )
    ]
    assert actual == [texts[:3], texts[3:4], texts[4:]]


def test_word_cache_returns_correct_values_after_eviction(monkeypatch):
    monkeypatch.setattr(batches, "CACHE_BYTES", 300)
    cache_misses, rng = [], np.random.default_rng(0)

    def to_uppercase(words):
        cache_misses.extend(words)
        return pc.ascii_upper(words)

    cache = batches.WordCache(to_uppercase)
    for _ in range(50):
        words = [f"w{i}" for i in rng.choice(40, 12, replace=False)]
        assert cache(pa.array(words)).to_pylist() == [word.upper() for word in words]
    assert 40 < len(cache_misses) < 50 * 12
