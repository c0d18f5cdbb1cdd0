"""Removal of lines that stand in three-line windows seen earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import materialise

ROW = ["doc_id", "text_key"]


def _same_row(a: DataFrame, b: DataFrame):
    return a.doc_id.eqNullSafe(b.doc_id) & (a.text_key == b.text_key)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` rid of repeated lines, and ``n_lines`` and ``n_removed``.

    Each run of three consecutive lines of a text is a window.  Of equal
    windows anywhere in the corpus the first stays, by ``doc_id`` and position;
    lines covered by any later one go.  Every removed line therefore still
    stands somewhere earlier.  Windows of blank lines only don't count, and
    texts of fewer than three lines stay as they are.

    A null text stays null, with 0 lines.  Rows without a ``doc_id`` count as
    the earliest; rows that repeat both id and text are treated alike.  Other
    columns are passed on unchanged; columns named ``n_lines`` or ``n_removed``
    are replaced.
    """
    others = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    text = F.col("text").cast("string")
    lines = F.split(text, "\n", -1)
    line = lambda at: F.element_at("lines", at)
    keyed = docs.select("doc_id", F.xxhash64(text).alias("text_key"), lines.alias("lines")).where("size(lines) >= 3")
    windows = keyed.select(*ROW, F.posexplode(F.transform(
        F.sequence(F.lit(1), F.size("lines") - 2),
        lambda i: F.when(F.trim(F.concat(line(i), line(i + 1), line(i + 2))) != "", F.struct(
            F.xxhash64(line(i), line(i + 1), line(i + 2)).alias("a"),
            F.xxhash64(F.lit(1), line(i + 2), line(i + 1), line(i)).alias("b"))))).alias("at", "window")).where("window is not null")
    windows = materialise(windows.select(*ROW, "at", "window.a", "window.b"), "windows")
    first = windows.groupBy("a", "b").agg(F.min(F.struct(*ROW, "at")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = windows.join(first, ["a", "b"]).where(~F.struct(*ROW, "at").eqNullSafe(F.col("first")))
    later = later.groupBy(*ROW).agg(F.array_sort(F.collect_set("at")).alias("covered"))

    # The input's columns travel as one, so their names can't clash with those used here.
    whole = docs.select(F.struct(*others).alias("row"), F.col("doc_id"), F.xxhash64(text).alias("text_key"))
    joined = whole.join(later, _same_row(whole, later), "left").select(
        "row", "covered", F.split(F.col("row")["text"].cast("string"), "\n", -1).alias("lines"))
    # Windows are equally long, so the kept stretches lie between the end of one and the start of the next.
    count = F.size("covered")
    begin = lambda i: F.when(i == 0, 0).otherwise(F.get("covered", i - 1) + 3)
    end = lambda i: F.when(i == count, F.size("lines")).otherwise(F.get("covered", i))
    stretches = F.transform(F.sequence(F.lit(0), count), lambda i: F.slice("lines", begin(i) + 1, F.greatest(F.lit(0), end(i) - begin(i))))
    kept = joined.withColumn("kept", F.when(F.col("covered").isNotNull(), F.flatten(stretches)).otherwise(F.col("lines")))
    size = lambda c: F.when(F.col(c).isNull(), 0).otherwise(F.size(c)).cast("long")
    left = F.when(F.col("covered").isNull(), F.col("row")["text"]).otherwise(F.array_join("kept", "\n"))
    return kept.select(
        *[left.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in others],
        size("lines").alias("n_lines"), (size("lines") - size("kept")).alias("n_removed"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their text after line deduplication."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return without_repeated_lines(docs.select("doc_id", "text"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without their repeated lines; those of which nothing is left go."""
    cleaned = without_repeated_lines(docs).where("n_removed = 0 or trim(text) <> ''")
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return cleaned.select(docs.columns)
