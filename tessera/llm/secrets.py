"""Credentials in texts: known forms, and strings that pass for random.

Known forms are assignments to names such as ``password`` or ``api_key``,
access key ids and long hexadecimal strings.  Beyond these, every long run that
mixes letters and digits is tested: if it were random over the alphabet of its
encoding, its symbols would be equally frequent (chi-squared test), the halves
of the alphabet would alternate by chance (runs test) and neighbours would be
unrelated (serial correlation).  Runs for which that can be rejected are
ordinary text; the rejections are made per length band with a bounded share of
false ones (Benjamini-Hochberg), so that random strings aren't waved through
because the corpus is large.  The rest are reported.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import materialise

ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Runs of 20 or more characters of the usual encodings that hold both a letter and a digit.
MIXED = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}"
#: Alphabets by encoding, the first that holds a string is taken as its own.
ALPHABETS = [("^[0-9a-f]+$", "0123456789abcdef"), ("^[0-9A-F]+$", "0123456789ABCDEF"), ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
             ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")]
KINDS = ["assign", "access", "hex", "random"]
#: p-values are counted in steps of a quarter of a power of ten, down to 1e-20.
STEPS, LAST = 4, 80
#: Elements of an array that are folded at a time: appending to an array copies it.
FOLDED = 256
MATCHES = "array<struct<start:int,end:int,value:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, also where ``use`` needs it for each element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running(numbers: Column, combine: Callable[[Column, Column], Column], start: int) -> Column:
    """The result of an associative ``combine`` over all elements up to each one, in time linear in their number."""
    kind = "struct<last:int,all:array<int>>"

    def fold(part: Column) -> Column:
        step = lambda state, x: _let(combine(state["last"], x), lambda y: F.struct(y.alias("last"), F.array_append(state["all"], y).alias("all"))).cast(kind)
        return F.aggregate(part, F.struct(F.lit(start).alias("last"), F.array().alias("all")).cast(kind), step)["all"]

    def joined(parts: Column) -> Column:
        """Parts that were folded by themselves go on from what those before them came to."""
        return _let(fold(F.transform(parts, lambda p: F.element_at(p, -1))), lambda ends: F.flatten(F.transform(parts, lambda p, i: F.when(i == 0, p).otherwise(
            _let(F.get(ends, i - 1), lambda before: F.transform(p, lambda x: combine(before, x)))))))

    return _let(numbers, lambda all_: F.when(F.size(all_) <= FOLDED, fold(all_)).otherwise(
        _let(F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / FOLDED).cast("int")), lambda i: fold(F.slice(all_, i * FOLDED + 1, F.lit(FOLDED)))), joined)))


def _matches(text: Column, pattern: str, value: int = 0) -> Column:
    """Leftmost non-overlapping matches: start and end in code points, and the text of group ``value``."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = found if value == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(value))
    sizes = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, match: F.length(gap) + F.length(match))
    rows = F.arrays_zip(_running(sizes, lambda a, b: a + b, 0).alias("end"), found.alias("match"), values.alias("value"))
    spans = F.transform(rows, lambda x: F.struct((x["end"] - F.length(x["match"])).alias("start"), x["end"].alias("end"), x["value"].alias("value")))
    return F.when(text.rlike(pattern), spans.cast(MATCHES)).otherwise(F.array().cast(MATCHES))


def _apart(candidates: Column, others: Column) -> Column:
    """The ``candidates`` that overlap none of the ``others``, found by passing over all of them in order."""
    marked = lambda spans, rank: F.transform(spans, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), m["value"].alias("value")))

    def passed(spans: Column) -> Column:
        reached = _running(F.transform(spans, lambda m: F.when(m["rank"] == 0, m["end"]).otherwise(0)), F.greatest, 0)
        ahead = F.reverse(_running(F.reverse(F.transform(spans, lambda m: F.when(m["rank"] == 0, m["start"]).otherwise(2**31 - 1))), F.least, 2**31 - 1))
        rows = F.arrays_zip(spans.alias("m"), reached.alias("reached"), ahead.alias("ahead"))
        free = F.filter(rows, lambda x: (x["m"]["rank"] == 1) & (x["reached"] <= x["m"]["start"]) & (x["ahead"] >= x["m"]["end"]))
        return F.transform(free, lambda x: F.struct(x["m"]["start"].alias("start"), x["m"]["end"].alias("end"), x["m"]["value"].alias("value"))).cast(MATCHES)

    both = F.array_sort(F.concat(marked(others, 0), marked(candidates, 1)))
    return F.when((F.size(candidates) == 0) | (F.size(others) == 0), candidates).otherwise(_let(both, passed))


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z`` (a close exponential fit)."""
    side = 0.5 * F.exp(-0.717 * F.abs(z) - 0.416 * z * z)
    return F.when(z > 0, side).otherwise(1 - side)


def randomness(text: Column) -> Column:
    """Probability that a random string of the same encoding and length looks as uneven as ``text``.

    The smallest of the three tests' p-values, times three.
    """
    alphabet = F.lit(ALPHABETS[-1][1])
    for pattern, symbols in reversed(ALPHABETS[:-1]):
        alphabet = F.when(text.rlike(pattern), symbols).otherwise(alphabet)
    plain = F.translate(text, "-_", "+/")
    codes = F.transform(F.filter(F.split(plain, ""), lambda c: c != ""), lambda c: F.instr(alphabet, c) - 1)

    def p_value(x: Column) -> Column:
        codes, size = x["codes"], x["size"].cast("double")
        n = F.size(codes).cast("double")
        pairs = F.arrays_zip(F.slice(codes, 1, F.size(codes) - 1).alias("a"), F.slice(codes, 2, F.size(codes) - 1).alias("b"))
        total = lambda items, value: F.aggregate(items, F.lit(0.0), lambda s, i: s + value(i))
        squares = total(F.array_distinct(codes), lambda c: F.pow(F.size(F.filter(codes, lambda d: d == c)).cast("double"), 2))
        spread = 2 / (9 * (size - 1))
        uneven = (F.pow((squares * size / n - n) / (size - 1), 1 / 3) - (1 - spread)) / F.sqrt(spread)
        turns = total(pairs, lambda p: ((p["a"] * 2 < size) != (p["b"] * 2 < size)).cast("double"))
        runs = (turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        middle = (size - 1) / 2
        related = total(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle)) / ((size * size - 1) / 12 * F.sqrt(n - 1))
        return F.least(F.lit(1.0), 3 * F.least(_upper_tail(uneven), 2 * _upper_tail(F.abs(runs)), 2 * _upper_tail(F.abs(related))))

    return F.element_at(F.transform(F.array(F.struct(codes.alias("codes"), F.length(alphabet).alias("size"))), p_value), 1)


def find_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """Spans of credentials in each text, one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id`` and ``spans``, an array of ``start``, ``end`` (code points, end
    exclusive), ``kind`` (``assign``, ``access``, ``hex`` or ``random``) and
    ``p``, the p-value of a random span, ordered by start, then kind.  Kinds
    are searched separately, so an assigned hexadecimal string has two spans;
    a random span never overlaps one of the others.  Of the strings that are
    random, about ``false_share`` of those dismissed as text may be missed.
    Null and empty texts have no spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    assign = F.filter(_matches(F.col("text"), ASSIGN, 1), lambda m: F.length(m["value"]) >= 8)
    found = docs.select("doc_id", text.alias("text")).select(
        "doc_id", assign.alias("assign"), _matches(F.col("text"), ACCESS).alias("access"),
        _matches(F.col("text"), HEX).alias("hex"), _matches(F.col("text"), MIXED).alias("mixed"))
    apart = _apart(F.col("mixed"), F.concat("assign", "access", "hex"))
    tested = F.transform(apart, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), randomness(m["value"]).alias("p")))
    spans = materialise(found.select("doc_id", *[
        F.transform(k, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))).alias(k) for k in KINDS[:3]], tested.alias("tested")), "spans")

    band = lambda m: F.floor(F.log2((m["end"] - m["start"]).cast("double"))).cast("int")
    step = lambda m: F.least(F.lit(LAST), F.floor(-F.log10(F.greatest(m["p"], F.lit(1e-30))) * STEPS)).cast("int")
    counts = spans.select(F.explode("tested").alias("m")).groupBy(band(F.col("m")).alias("band"), step(F.col("m")).alias("step")).agg(F.count("*").alias("n"))
    # At most 32 bands of LAST + 1 steps: for each, how many candidates have a p-value as small or smaller.
    by_band = counts.groupBy("band").agg(F.collect_list(F.struct("step", "n")).alias("steps"), F.sum("n").alias("all"))
    reached = F.filter(F.sequence(F.lit(0), F.lit(LAST)), lambda s: F.pow(F.lit(10.0), -s / STEPS) * F.col("all") <= false_share * F.aggregate(
        F.filter("steps", lambda x: x["step"] >= s), F.lit(0).cast("long"), lambda t, x: t + x["n"]))
    limits = by_band.select("band", F.coalesce(F.array_min(reached), F.lit(LAST + 1)).alias("limit"))
    limits = limits.agg(F.map_from_entries(F.collect_list(F.struct("band", "limit"))).alias("limits"))
    limited = spans.withColumn("limits", limits.scalar())
    random = F.filter("tested", lambda m: step(m) < F.coalesce(F.element_at("limits", band(m)), F.lit(LAST + 1)))
    kind = "array<struct<start:int,rank:int,end:int,kind:string,p:double>>"

    def named(rank: int) -> Column:
        spans, p = (random, lambda m: m["p"]) if KINDS[rank] == "random" else (F.col(KINDS[rank]), lambda m: F.lit(None))
        return F.transform(spans, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"),
            F.lit(KINDS[rank]).alias("kind"), p(m).cast("double").alias("p"))).cast(kind)

    ordered = F.array_sort(F.concat(*map(named, range(len(KINDS)))))
    return limited.select("doc_id", F.transform(ordered, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), m["kind"].alias("kind"), m["p"].alias("p"))).alias("spans"))


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number of secrets of each known form in every document, and where all of them are."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    base = F.filter("spans", lambda m: m["kind"] != "random")
    written = lambda spans: F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
