"""Word ids against the tokenizer itself.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tessera.llm.word_ids import coder
from tessera.llm.words import split_words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_are_those_of_the_tokenizer():
    r = random.Random(1)
    mixed = "abcdefghiklmnorstuvwxyz     '''sstdmrevell.,!?-$%0123456789ABÉßñĦ²½ªµ·×÷́ 中🎉"
    texts = ["", " ", "It's 100% <|endoftext|> o'clock now\x1c!", "x" * 3000, "don't'll''s 'tis ..'s '", "İstanbul ŸŁ ŉ ǅ ſ", "a<|endoftext|>b <| <|startoftext|>",
             *("".join(r.choices(mixed, k=r.randrange(40))) for _ in range(3000)), *("".join(r.choices("'strevlmd .,1", k=r.randrange(20))) for _ in range(3000)),
             *(f"{chr(i)}a b{chr(i)} {chr(i)}" for i in range(1, 0x250))]
    words = split_words(pa.array(texts, pa.large_string()))
    ids, ends = coder(PATH).code(words)
    at = np.concatenate([[0], ends])[words.splits]
    whole = Tokenizer.from_file(PATH)
    for i, text in enumerate(texts):
        assert ids[at[i] : at[i + 1]].tolist() == whole.encode(text, add_special_tokens=False).ids, text
