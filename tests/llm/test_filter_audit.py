"""Interactions of text filters against removing documents one by one.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from tessera.llm.filter_audit import COUNTS, audit


def a_text(r: random.Random) -> str:
    words = [f"w{r.randrange(r.choice([60, 5000]))}" for _ in range(r.choice([0, 5, 99, 100, 180]))]
    text = r.choice([" ", "\n", "  ", "\t"]).join(words)
    return r.choice([text, text, text.upper(), text + " ñ #", text.replace("w", "W")])


def test_counts_match_removal_one_by_one(spark):
    r = random.Random(4)
    texts = [None, "", "", " \n", "#", "É" * 300, "A" + "b" * 9, "A" + "b" * 8, *(a_text(r) for _ in range(150))]
    texts += r.choices(texts, k=60)
    rows = [(t, i, r.choice(["en", "de", None, ""]), "x", 1) for i, t in enumerate(texts)]
    rows += [rows[3], (rows[20][0], 20, "fr", "x", 1)]  # a repeated row, and a repeated id
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, len(texts), 2)] + [(4, 1, 0), (None, 1, 1), (10**6, 1, 1)]
    docs = spark.createDataFrame(rows, "text string, doc_id long, lang string, digest string, mask int").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")

    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    judged = []
    for text, i, lang, *_ in rows:
        whole = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", whole)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", whole)) > 10 * len(whole),
                 "D": bool(re.search(r"[#$%&*|]", whole)), "E": any((t or "") == whole and j < i for t, j, *_ in rows)}
        judged.append((lang or "", {f for f in fails if fails[f]}, i in good, i in toxic))
    expected = {}
    for part in {p for p, *_ in judged}:
        own = [d for d in judged if d[0] == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                removed_by[f] += len(gone)
                expected[part, "".join(order), step] = [len(left), len(gone), sum(f in d[1] for d in own) - len(gone), sum(d[1] == {f} for d in own),
                                                        sum(d[2] for d in gone), sum(d[3] for d in gone)]
        for key in expected:
            if key[0] == part:
                expected[key].append(removed_by[key[1][key[2] - 1]])
    got = {(x.part, x.filter_order, x.step): [x[c] for c in COUNTS] for x in audit(docs, marks).collect()}
    assert got == expected


def test_missing_ids_labels_and_documents(spark):
    docs = spark.createDataFrame([(None, "a", "en"), (None, "a", "en"), (7, "a", "de"), (8, "a", "de"), (None, "b", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    copies = {r.part: r.removed for r in audit(docs, labels).where("filter_order = 'EABCD' AND step = 1").collect()}
    assert copies == {"en": 2, "de": 1}
    assert audit(docs.where(F.lit(False)), labels).count() == 0
