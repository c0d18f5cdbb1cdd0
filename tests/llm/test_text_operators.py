"""Text corpus operators on built rows, against plain Python versions.

All texts, credentials and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.llm import chat_format, decontamination, line_dedup, main_text, ngram_join, packing, quality, secrets, sharding, substring_dedup
from tessera.llm.graph import components
from tessera.llm.labelled_pages import LABELLED_PAGES

DOCS = "text string, doc_id long, lang string, source string, n_chars long, label string, lines string, block string, component_id string, shard int"
WORD = r"[^\x20\x09-\x0D]+"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeioulnrst") for _ in range(r.randint(2, 8))) + r.choice(["", "", "", "", ".", ","]) for _ in range(n))


def with_changes(text: str, seed: int, n: int) -> str:
    r, words = random.Random(seed), text.split()
    for _ in range(n):
        words[r.randrange(len(words))] = f"new{r.randrange(10**6)}"
    return " ".join(words)


ODD = [None, "", " \n\t ", "a", "Ünïcode wörd", "word " * 3000, "x" * 50_000, "l\n" * 300, prose(1, 9000)]


@pytest.fixture(scope="module")
def texts():
    """Near copies of several degrees, copies, odd texts and unrelated ones."""
    base = prose(7, 200)
    near = [with_changes(base, i, i % 9) for i in range(60)]
    return [*ODD, *near, base, base, base.upper(), *(prose(i, i) for i in range(100, 160))]


def table(spark, texts):
    """Documents with the id not first, and columns whose names operators use themselves."""
    rows = [(t, i, ["en", "de", None][i % 3], f"s{i % 4}", len(t or ""), "x", "y", "z", "c", 9) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def sets_of(text: str | None, size: int) -> set:
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("words", "percent", "tile"), [(3, 90, 512), (5, 80, 512), (1, 99, 512), (3, 90, 7), (5, 80, 7)])
def test_similar_groups_match_all_pairs(spark, texts, monkeypatch, words, percent, tile):
    monkeypatch.setattr(ngram_join, "TILE", tile)  # small tiles split even these clusters
    monkeypatch.setattr(ngram_join, "FEW", 16 if tile > 99 else 3)
    sets = [sets_of(t, words) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(table(spark, texts), words, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_one_document_of_each_group_stays(spark, texts):
    docs = table(spark, texts).union(table(spark, ["no id", "no id", texts[20], prose(7, 200)]).withColumn("doc_id", F.lit(None).cast("long")))
    docs = docs.union(docs.where("doc_id = 120"))
    kept = ngram_join.one_per_group(spark, docs, "")
    assert kept.columns == docs.columns
    groups = {r.component_id for r in ngram_join.similar_groups(table(spark, texts)).collect()}
    assert len(groups) < len(texts) - 20
    # The two rows without an id that copy others go, and the two that equal each other leave one.
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == sorted([-1, *groups])


@pytest.mark.parametrize(("sent", "moved"), [(10, False), (0, True)])
def test_texts_stay_where_they_are_while_few_are_copies(spark, monkeypatch, sent, moved):
    monkeypatch.setattr(ngram_join, "SENT", sent)
    docs = spark.createDataFrame([(i, f"a text of its own {max(i, 3)} and no more") for i in range(8)], "doc_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = ngram_join.one_per_group(spark, docs, "")
        assert sorted(r.doc_id for r in kept.collect()) == [0, 4, 5, 6, 7]
        assert ("SortMergeJoin" in kept._jdf.queryExecution().executedPlan().toString()) == moved
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_operators_take_empty_tables(spark):
    docs = table(spark, []).select("doc_id", "text", "lang")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    results = [packing.pack(docs, packing.tokenizer_file()), quality.judge(docs, labels), secrets.find_secrets(docs), line_dedup.without_repeated_lines(docs),
               main_text.extract_main_text(pages), chat_format.read_back(chat_format.format_conversations(turns)), ngram_join.similar_groups(docs),
               substring_dedup.repeated_passages(docs)]
    assert [r.count() for r in results] == [0] * len(results)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (200, 201), (201, 200), (None, 3)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(41)} | {(200, 200), (201, 200)}


def test_repeated_lines_match_plain_version(spark):
    shared = [prose(i, 6) for i in range(5)]
    texts = [*ODD, "\n".join(shared), "\n".join(["own", *shared, "end"]), "\n".join(shared[:2]), "\n".join([shared[0]] * 5), "\n\n\n\n\n", "\n".join(shared[1:4] + ["tail"])]
    first, expected = {}, {}
    windows = lambda lines: ((i, tuple(lines[i : i + 3])) for i in range(len(lines) - 2) if "".join(lines[i : i + 3]).strip(" "))
    for n, text in enumerate(texts):
        for i, window in windows((text or "").split("\n")):
            first.setdefault(window, (n, i))
    for n, text in enumerate(texts):
        lines = (text or "").split("\n")
        gone = {i + k for i, w in windows(lines) if first[w] != (n, i) for k in range(3)}
        expected[n] = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
    docs = table(spark, texts)
    got = line_dedup.without_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_removed"]
    assert {r.doc_id: r.text for r in got.collect()} == expected
    assert line_dedup.drop_repeated_lines(spark, docs, "").columns == docs.columns


def test_contamination_finds_moved_parts(spark):
    items = [prose(i, 40) for i in range(20, 24)]
    a, b = " ".join(items[0].split()[:20]), " ".join(items[0].split()[20:])
    texts = [*ODD, f"{prose(50, 30)} {items[1]} {prose(51, 30)}", f"{b} {prose(52, 30)} {a.upper()}", prose(53, 300), " ".join(items[2].split()[:15]), items[3]]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "too short"), (None, items[0])], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.n_tiles, r.covered_words) for r in decontamination.contaminated(table(spark, texts), benchmark).collect()}
    n = len(ODD)
    assert got == {(n, 1, 1, 40), (n + 1, 0, 2, 40), (n + 4, 3, 1, 40)}
    assert decontamination.contaminated(table(spark, texts).limit(0), benchmark).count() == 0
    assert decontamination.contaminated(table(spark, texts), benchmark.limit(0)).count() == 0


def test_contamination_by_an_item_that_repeats_itself(spark):
    item = " ".join([prose(25, 8)] * 12)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.contaminated(table(spark, [prose(26, 90), f"{prose(27, 30)} {item}"]), benchmark)
    assert [tuple(r) for r in found.collect()] == [(1, 1, 1, 96, 96)]


def test_tiles_are_longest_first_and_disjoint():
    item, text = np.arange(1, 31, dtype=np.uint64), np.array([*range(20, 31), 99, *range(1, 16), 98, *range(10, 22)], np.uint64)
    assert decontamination.greedy_tiles(item, text) == [(0, 12, 15), (19, 0, 11)]


def test_long_repeated_passages_go_and_the_first_stays(spark):
    passage = prose(77, 70)
    texts = [*ODD, f"{prose(60, 50)} {passage} {prose(61, 50)}", f"{prose(62, 33)} {passage} {prose(63, 20)}", prose(64, 400), passage]
    got = {r.doc_id: r for r in substring_dedup.repeated_passages(table(spark, texts)).collect()}
    n = len(ODD)
    assert set(got) == {n + 1, n + 3}
    for i, row in got.items():
        (span,) = row.removed
        assert span.first_id == n and span.words >= 45 and texts[i][span.start : span.end] in passage
        assert row.kept_text == texts[i][: span.start] + texts[i][span.end :]


def test_repeated_passages_do_not_depend_on_neighbours(spark):
    passages = [prose(i, 40) for i in range(200, 240)]
    docs = table(spark, [*ODD, *passages, *(prose(i, 30) for i in range(300, 340)), *passages])
    results = [{tuple(r) for r in substring_dedup.repeated_passages(dealt).select("doc_id", "kept_text", F.to_json("removed")).collect()}
               for dealt in (docs.coalesce(1).sortWithinPartitions("doc_id"), docs.coalesce(1).sortWithinPartitions(F.desc("doc_id")), docs.repartition(7, "text"))]
    assert results[0] == results[1] == results[2]
    assert {(i, text) for i, text, _ in results[0]} == {(len(ODD) + 80 + i, "") for i in range(40)}


def test_pieces_restore_every_document(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coder = Tokenizer.from_file(path)
    texts = [*texts, "It's 100% <|endoftext|> o'clock\u00a0now\x1c!", *(prose(i, 700) for i in range(30))]
    rows = packing.pack(table(spark, texts).coalesce(1), path).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = coder.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert [p.start for p in pieces] == [0, *np.cumsum([p.length for p in pieces])[:-1]]
        assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == ids
    sizes = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sizes[r.sequence_id]
        sizes[r.sequence_id] += r.length
    assert max(sizes.values()) <= packing.LENGTH
    assert sum(sizes.values()) > 0.93 * packing.LENGTH * (len(sizes) - 1)


def test_cuts_are_the_cheapest():
    r = random.Random(5)
    for _ in range(50):
        places = np.cumsum([0, *(r.randint(1, 9) for _ in range(12))])
        fees = np.array([0, *(r.choice([0, 3, 8]) for _ in range(12))])

        def cheapest(j: int) -> float:
            return 0 if j == 0 else fees[j] + min(cheapest(i) + 20 - (places[j] - places[i]) for i in range(j) if places[j] - places[i] <= 20)

        cuts = packing.best_cuts(places, fees, 20, to_end=True)
        cost = sum(20 - (b - a) + fees[list(places).index(b)] for a, b in zip([0, *cuts[:-1]], cuts, strict=True))
        assert cuts[-1] == places[-1] and cost == cheapest(12)


def test_shards_are_equal_and_complete(spark, texts):
    docs = table(spark, texts[9:] * 3)
    layout, moves = sharding.reshard(docs, F.pmod("doc_id", F.lit(3)), 4)
    rows = layout.collect()
    assert sorted((r.doc_id, r.text, r.label) for r in rows) == sorted((r.doc_id, r.text, r.label) for r in docs.collect())
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += len(r.text.encode()) + 1
    assert max(sizes.values()) - min(sizes.values()) < 4000 and len(sizes) == 4
    assert sharding.reshard(docs.limit(0), F.lit(0), 4)[0].count() == 0


def test_resharding_to_fewer_shards_keeps_every_row(spark):
    docs = table(spark, [prose(i, 20) for i in range(80)])
    # One old shard holds a quarter of all already, as each of the new ones shall.
    for old in (F.when(F.col("doc_id") < 20, 0).otherwise(F.col("doc_id") % 7 + 1), F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") % 8)):
        rows = sharding.reshard(docs, old, 4)[0].collect()
        assert sorted(r.doc_id for r in rows) == list(range(80)) and {r.shard for r in rows} == {0, 1, 2, 3}


def test_positions_in_shards_have_no_gaps(spark, tmp_path):
    table(spark, [*ODD, *(prose(i, 30) for i in range(60)), "", None]).write.parquet(f"{tmp_path}/documents.parquet")
    slots = {}
    for r in sharding.balanced_shards(spark, str(tmp_path)).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values()) and sum(map(len, slots.values())) == len(ODD) + 62


def test_flow_matches_all_ways_to_send():
    r = random.Random(3)
    for _ in range(30):
        supply = [r.randint(0, 3) for _ in range(3)]
        demand = [0, 0]
        for _ in range(sum(supply)):
            demand[r.randrange(2)] += 1
        cost = [[r.randint(0, 5) for _ in demand] for _ in supply]
        least = min(sum(a * c[0] + (s - a) * c[1] for a, s, c in zip(way, supply, cost))
                    for way in product(*(range(s + 1) for s in supply)) if sum(way) == demand[0])
        sent = sharding.min_cost_flow(supply, demand, cost)
        assert [sum(row) for row in sent] == supply and [sum(col) for col in zip(*sent)] == demand
        assert sum(a * c for row, costs in zip(sent, cost) for a, c in zip(row, costs)) == least


def test_flow_costs_least():
    assert sharding.min_cost_flow([5, 3], [4, 4], [[0, 1], [1, 0]]) == [[4, 1], [0, 3]]
    # The cheapest first choice has to be taken back.
    sent = sharding.min_cost_flow([4, 4], [4, 4], [[1, 2], [1, 9]])
    assert sent == [[0, 4], [4, 0]]


def test_quality_measures_and_bounded_rejection(spark):
    good = [prose(i, 60) for i in range(400)]
    noisy = [" ".join(w + "%%" for w in prose(i, 60).split()) for i in range(400, 500)]
    texts = [*ODD, *good, *noisy]
    docs = table(spark, texts).withColumn("lang", F.lit("en"))
    labels = spark.createDataFrame([(i + len(ODD), int(i < 400)) for i in range(0, 500, 2)] + [(None, 1), (3, None)], "doc_id long, quality long")
    rows = {r.doc_id: r for r in quality.judge(docs, labels).collect()}
    assert len(rows) == len(texts)
    for i in [*range(len(ODD)), 20, 450]:
        words = re.findall(WORD, texts[i] or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        again = {k + d for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for d in range(8)}
        lines = [x for x in (texts[i] or "").split("\n") if re.search(WORD, x)]
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_dup_lines, rows[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert rows[i].base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
    assert all(rows[i + len(ODD)].kept == (i < 400) for i in range(500))
    unlabelled = quality.judge(docs, labels.limit(0)).where("not base_failed")
    assert unlabelled.where("not kept").count() == 0


def test_rejected_rows_take_no_others_along(spark, tmp_path):
    spark.createDataFrame([(1, 1)], "doc_id long, quality long").write.parquet(f"{tmp_path}/labels.parquet")
    good = [prose(i, 60) for i in range(3)]
    rows = [(None, good[0], "en"), (None, "too short", "en"), (None, None, None), (7, good[1], None), (7, "short too", None), (8, good[2], "de")]
    kept = quality.keep_good(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == sorted(good)


def test_binomial_bound():
    # 58 good documents without a rejection are too few for 5 % at a confidence of 95 %, 59 are enough.
    assert not quality.rejections_bounded(0, 58, 0.05, 0.05)
    assert quality.rejections_bounded(0, 59, 0.05, 0.05)
    assert not quality.rejections_bounded(1, 59, 0.05, 0.05)


def test_secrets_match_patterns_and_random_strings_are_found(spark):
    r = random.Random(9)
    token = lambda n, letters=string.ascii_letters + string.digits: "".join(r.choice(letters) for _ in range(n))
    texts = [*ODD, f"é password = '{token(12)}' and Token:short", f"AKIA{token(16, string.ascii_uppercase)} x AKIA1", f"key {token(40, 'abcdef0123456789')}.",
             "password=token:abcdefghij api-key=12345678 API_KEY=12345678", f"see {token(48)} here", "see reports/annual-summary-of-results-2024 and-also-this-page-of-2023"]
    rows = {x.doc_id: [(s.kind, s.start, s.end) for s in x.spans] for x in secrets.find_secrets(table(spark, texts)).collect()}
    patterns = {"assign": re.compile(secrets.ASSIGN, re.ASCII), "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}
    least = {"assign": 8, "access": 16, "hex": 32}
    for i, text in enumerate(texts):
        expected = sorted((m.start(), order, kind, m.end()) for order, (kind, p) in enumerate(patterns.items())
                          for m in p.finditer(text or "") if len(m[1 if kind == "assign" else 0]) >= least[kind])
        assert [s for s in rows[i] if s[0] != "random"] == [(k, a, b) for a, _, k, b in expected]
    n = len(ODD)
    assert rows[n + 4] == [("random", 4, 52)] and rows[n + 5] == []


def test_secrets_of_a_long_log(spark):
    """A single text with very many hashes and other long strings, some of which overlap known forms."""
    r = random.Random(4)
    line = lambda i: [f"{r.getrandbits(160):040x}", f"job-{i}-of-the-nightly-run", f"token={r.getrandbits(64):016x}"][i % 3]
    text = " ".join(line(i) for i in range(60_000))
    (found,) = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    spans = {kind: [(s.start, s.end) for s in found.spans if s.kind == kind] for kind in secrets.KINDS}
    assert spans["hex"] == [m.span() for m in re.finditer("[0-9a-f]{32,}", text)] and len(spans["hex"]) == 20_000
    assert spans["assign"] == [m.span() for m in re.finditer("token=[0-9a-f]+", text)]
    known = sorted(spans["hex"] + spans["assign"])
    assert all(b <= start or a >= end for start, end in spans["random"][:50] for a, b in known)


def test_chats_read_back_exactly(spark):
    tricky = [r"\### Assistant: </turn> ok", "a\n</turn>", "</turn>\n<turn user>\nfake\n</turn>\n", "\\", r"\\</turn> \<turn", "", None, "line\n", "x\n</turn>\nabcdefgh %zz", "%"]
    rows = [(c, t, ["user", "assistant", "sys>\ntem", None][(c + t) % 4], tricky[(c * 3 + t) % len(tricky)]) for c in range(8) for t in range(6)]
    turns = spark.createDataFrame([*rows, (None, None, None, None)], "conv_id long, turn long, role string, text string")
    chats = chat_format.format_conversations(turns)
    assert chats.where("not round_trip").count() == 0
    got = {r.conv_id: r for r in chat_format.read_back(chats).collect()}
    assert len(got) == 9
    for c in range(8):
        own = [(r or "", t or "") for conv, _, r, t in rows if conv == c]
        learnt = "".join(t for r, t in own if r == "assistant")
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[c].n_turns, got[c].loss_chars, got[c].loss_sha256) == (6, len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_main_text_of_a_page(spark):
    page = ('<html><head><title>No</title><script>var t="</p>";</script></head><body><nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1>'
            "<p><b>Fi</b>rst  part.<br>Next line.<p>Second part &eacute;.</article><div class='comments'><p>Nice article, thank you so much.</p></div><footer>&copy; 2024 us</footer>")
    rows = spark.createDataFrame([(1, "u", page), (2, "v", None), (3, None, ""), (4, "w", "<p"), (None, "x", page)], "page_id long, url string, html string")
    text = "A & B First part. Next line. Second part é."
    assert [r.text for r in main_text.extract_main_text(rows).orderBy("url").collect()] == ["", text, "", "", text]


@pytest.mark.parametrize(("start", "between"), [
    ("<head><title>No</title><body>", ""), ("<head><title>No</title><meta charset='utf-8'>", ""), ("<head><title>No</head><body>", ""), ("<body hidden>", ""),
    ("<body>", "<svg width='9'/>"), ("<body>", "<math/>"), ("<body>", "<svg><path d='M0'/><text>No</text></svg>"),
    ("<body>", "<p hidden>No"), ("<body>", "<p hidden>No<hr>"), ("<body>", "<div><span hidden>No <span>no</span> no</div>"), ("<body>", "<ul><li hidden>No</ul>"),
    ("<body>", "<table><caption hidden>No<thead><tr hidden><td>No<tbody><tr><td hidden>No</table>"), ("<body>", "<noscript></div></article>No</noscript>")])
def test_only_hidden_parts_of_a_page_are_left_out(start, between):
    page = f"{start}<article><h1>A title</h1><p>The first part of a story.</p>{between}<p>The second part of a story.</p></article>"
    assert main_text.main_text(main_text.Model(LABELLED_PAGES), page) == "A title The first part of a story. The second part of a story."


def test_page_model_gives_exact_marginals():
    model = main_text.Model(LABELLED_PAGES)
    page = main_text.Page("<body><div><p>One sentence.</p><ul><li>two</li></ul></div><footer>three</footer></body>")
    said = main_text.features(page, page.blocks())
    n, total, on = len(page.nodes), 0.0, np.zeros(len(page.nodes))
    for state in range(0, 1 << n, 2):  # the first node, the page, isn't main text
        bits = [state >> i & 1 for i in range(n)]
        weight = np.exp(sum(sum(model.weights.get(f, 0.0) for f in said[i]) for i in range(n) if bits[i]))
        for i in range(1, n):
            parent = page.nodes[i]["parent"]
            weight *= model.steps[main_text.is_frame(page.nodes[parent])][2 * bits[parent] + bits[i]]
        total += weight
        on += weight * np.array(bits)
    assert np.allclose(model.marginals(page, said), on / total)


