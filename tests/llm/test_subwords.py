"""Subword ids and texts against the sentencepiece library.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tessera.llm import merges, subwords

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "  ", " a", "a ", "▁a ▁▁ b▁", " " * 3000, "x" * 20_000, "\n" * 500, "ab" * 999, "𝔘ñïcode 🎉 \u0000\r\n\t", "<s> </s> <unk> <0x41>",
       "没有空格的一段文字" * 60, "é é", "0123456789" * 50]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


def mixtures(library, seed: int) -> list[str]:
    r = random.Random(seed)
    pieces = [library.id_to_piece(r.randrange(259, len(library))).replace("▁", " ") for _ in range(4000)]
    letters = "aeinorst" * 3 + "      \n\t.,;=/_-(){}0127ABCéüß中的▁🎉"
    return ["".join(r.choices(pieces, k=r.randrange(30))) for _ in range(1500)] + ["".join(r.choices(letters, k=r.randrange(200))) for _ in range(1500)]


def test_documents_are_coded_like_the_library_does(spark, library):
    texts = [*ODD, *mixtures(library, 1)]
    rows = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)] + [("no id", None, "x")], "text string, doc_id long, ids string").repartition(3)
    got = {r.doc_id: r for r in subwords.decode(subwords.encode(rows, PATH), PATH).collect()}
    assert len(got) == len(texts) + 1
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert got[i].ids == ids, text
        assert got[i].text == library.decode(ids)
    assert subwords.encode(rows.limit(0), PATH).count() == 0


def test_rounds_and_single_merges_agree(library, monkeypatch):
    texts = [t or "" for t in [*ODD, *mixtures(library, 2)]]
    monkeypatch.setattr(merges, "ROUNDS", 2)  # leaves nearly all to merging one by one
    assert subwords.text_ids(subwords.vocabulary(PATH), pa.array(texts, pa.large_string())).to_pylist() == library.encode(texts)


def test_any_ids_are_decoded(spark, library):
    r = random.Random(3)
    lists = [[r.choice([r.randrange(3, len(library)), r.randrange(3, 259), 0, 259]) for _ in range(r.randrange(9))] for _ in range(500)]
    lists = [[1, *ids, 2] for ids in lists]
    coded = spark.createDataFrame([*enumerate(lists), (-1, None)], "doc_id long, ids array<int>")
    got = {x.doc_id: x.text for x in subwords.decode(coded, PATH).collect()}
    assert got == {-1: ""} | {i: library.decode(ids) for i, ids in enumerate(lists)}
