"""Tests for memory a Python worker retains after a batch. Workers are reused, so it accumulates across stages."""

import subprocess
import sys
import tracemalloc
from pathlib import Path

import pyarrow as pa

from riskframe.llm.queries import default_tokenizer
from riskframe.llm.tokenizing import TextEncoder

HASH_MEMORY_SCRIPT = """
import tracemalloc
import numpy as np
from riskframe.llm.words import RollingHash
tracemalloc.start()
RollingHash(np.ones(1 << 20, np.uint64))
print(tracemalloc.get_traced_memory()[0])
"""


def test_word_cache_has_low_memory_overhead_per_entry():
    encoder = TextEncoder(Path(default_tokenizer()).read_text("utf-8"))
    n_words = 20_000
    encoder.encode(pa.array(["warm up"]))
    texts = pa.array([" ".join(f"w{i}" for i in range(n_words))])
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode(texts)
        python_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(encoder._remembered) == n_words + 2
    assert python_bytes + pa.total_allocated_bytes() - arrow_bytes_before < 60 * n_words


def test_rolling_hash_does_not_retain_lookup_tables():
    repo_root = Path(__file__).parents[2]
    assert (
        int(
            subprocess.check_output(
                [sys.executable, "-c", HASH_MEMORY_SCRIPT], cwd=repo_root
            )
        )
        < 1 << 20
    )
