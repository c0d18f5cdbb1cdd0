"""Packing looks at a little text at a time, so that its tasks stay small beside others on one machine."""

import os
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from tessera.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_memory_stays_small_beside_a_large_batch(monkeypatch):
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    rng = np.random.default_rng(5)
    words = np.array(["".join(w) for w in rng.choice(list("abcdefghinorst"), (20_000, 6))])
    texts = [" ".join(words[rng.integers(0, len(words), 600)]) for _ in range(1000)]  # 4.2 MB
    batch = pa.record_batch({"doc_id": pa.array(range(1000), pa.int64()), "text": pa.array(texts)})
    packing.coder(TOKENIZER)
    tracemalloc.start()
    try:
        lengths = {i: 0 for i in range(1000)}
        for pieces in packing._pack([batch], TOKENIZER, 2048):
            for doc_id, length, ids in zip(*(pieces.column(c).to_pylist() for c in ("doc_id", "length", "ids"))):
                assert len(ids) == 4 * length
                lengths[doc_id] += length
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert min(lengths.values()) > 600
    assert peak < 45e6
