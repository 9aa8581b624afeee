"""Quality rules on whole documents, and the frequency of lines across documents.

Menus, notices and other boilerplate show as lines that many different documents of one
host share.  Such lines are found by counting, for each host and normalised line, the
documents that have it.  A document of which too little is left without them is
rejected.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "[\\x20\\x09-\\x0D]+"
WINDOW = 8


def with_text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``.

    A null text has no words.  Each stage's arrays are columns of their own, because
    the functions below look things up in them for every element.
    """
    docs = docs.withColumn("_text", F.coalesce(text, F.lit("")))
    words = F.filter(F.split("_text", SPACE), lambda w: w != "")
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    docs = docs.withColumns({"_words": words, "_lines": lines})
    n = F.size("_words")
    # A hash of each run of eight words; runs that occur once matter no further.
    runs = F.when(n >= WINDOW, F.transform(F.sequence(F.lit(1), n - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_words", i, WINDOW))))
    docs = docs.withColumn("_runs", F.coalesce(runs, F.array().cast("array<bigint>")))
    placed = F.array_sort(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("_placed", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), placed))
    near = lambda i, step: F.get(F.col("_placed"), i + step).h
    again = F.filter("_placed", lambda x, i: F.coalesce(x.h == near(i, -1), F.lit(False)) | F.coalesce(x.h == near(i, 1), F.lit(False)))
    docs = docs.withColumn("_again", F.array_sort(F.transform(again, lambda x: x.i)))
    covered = F.aggregate(
        F.transform("_again", lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("_again"), j + 1) - p, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, x: total + x,
    )
    return docs.withColumns({
        "n_words": n.cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace("_text", "[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0).cast("long")),
    }).drop("_text", "_words", "_runs", "_placed", "_again")


def normalised(line: Column) -> Column:
    """A line without regard to case, numbers, punctuation and spacing; one without letters as it is."""
    words = F.trim(F.regexp_replace(F.lower(line), "[\\s\\d\\p{Punct}]+", " "))
    return F.when(line.rlike("[^\\s\\d\\p{Punct}]"), words).otherwise(F.trim(line))


def apply_line_rules(
    docs: DataFrame, host: str = "source", text: str = "text", max_documents: int = 20, least_left: float = 0.3,
) -> DataFrame:
    """Every document's ``text`` without boilerplate lines, its measures and whether it is ``kept``.

    A line that more than ``max_documents`` different documents of its host have is
    boilerplate.  Documents with the same lines count as one, because what only they
    share is copied prose, of which de-duplication keeps one copy.  A document
    fails the base rules with under 20 words or with over 30 % of them in repeated
    runs of eight.  It is also rejected if less than ``least_left`` of its words is
    outside boilerplate.  Documents without a host count as one host; repeated rows
    are returned as they are.  Measures and line hashes are checkpointed
    without the text, which is joined again at the end.
    """
    hashed = lambda line: F.xxhash64(normalised(line))
    docs = docs.select("doc_id", F.col(text).alias("text"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"))
    docs = docs.withColumn("version", F.xxhash64("host", "text"))
    counted = F.transform("_lines", lambda line: F.struct(
        hashed(line).alias("line"), F.size(F.filter(F.split(line, SPACE), lambda w: w != "")).alias("words"),
    ))
    measured = with_text_measures(docs)
    measured = measured.withColumn("lines", counted).drop("text", "_lines").withColumn("row", F.monotonically_increasing_id()).checkpoint()

    lines = measured.select("row", "host", F.inline("lines")).groupBy("row", "host", "line").agg(F.sum("words").alias("words"))
    frequent = measured.select("host", F.xxhash64("lines.line").alias("content"), F.explode(F.array_distinct("lines.line")).alias("line")).distinct()
    frequent = frequent.groupBy("host", "line").agg(F.count("*").alias("documents")).where(F.col("documents") > max_documents).checkpoint()
    boilerplate = lines.join(frequent, ["host", "line"]).groupBy("row").agg(
        F.sum("words").alias("boilerplate_words"), F.array_sort(F.collect_list("line")).alias("cut"),
    )

    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    left = F.col("n_words") - F.col("boilerplate_words")
    measures = (
        measured.drop("lines", "host").join(boilerplate, "row", "left").drop("row")
        .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0).cast("long")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (left >= least_left * F.col("n_words")))
        .distinct()  # equal rows have equal measures
        .withColumnsRenamed({"doc_id": "_id", "version": "_version"})
    )
    rest = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("cut", hashed(line)) | ~line.rlike("[^\\x20\\x09-\\x0D]"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    return (
        docs.join(measures, same).withColumn("text", F.when(F.col("cut").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")))
        .drop("host", "version", "_id", "_version", "cut")
    )
