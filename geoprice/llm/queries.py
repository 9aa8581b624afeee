"""Corpus jobs over a data folder: each applies one operator to a whole table.

``data_dir`` holds the Parquet tables ``documents``, ``labels``, ``benchmark``,
``embeddings``, ``pages`` and ``conversations``.  Vocabulary files are read from ``tokenizers``, by
default the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoprice.operators.joins import broadcast_if_small

from . import bpe, codes, decontamination, html, line_rules, packing, passages, quality, simhash, toxicity, vectors
from .samples import fold


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str, tokenizers: str | None = None) -> bytes:
    return bpe.read_vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: learned without the held-out third, which it marks."""
    docs, held_out = table(spark, data_dir, "documents"), fold("doc_id", 3) == 1
    model = quality.train(docs, table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: learned without the held-out quarter, which it marks."""
    docs, held_out = table(spark, data_dir, "documents"), fold("doc_id", 4) == 2
    model = toxicity.train(docs, table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def line_frequency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, and whether rules and shared lines let it stay."""
    return line_rules.apply_line_rules(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "boilerplate_words",
    )


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share with earlier ones, exactly or nearly."""
    return passages.repeated_passages(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of 1,024, with a checksum of each piece's ids."""
    pieces = packing.pack(table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    words = vocabulary("byte_bpe_multi_50k.tiktoken")
    coded = table(spark, data_dir, "documents").select("doc_id", bpe.encode("text", words).alias("ids"))
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(bpe.decode("ids", words), 256).alias("decoded_sha256"),
    )


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.9 or more."""
    return vectors.link_vectors(table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    pages = table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", html.main_text(html.train(pages), "html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash of four-word shingles and its group within four bits."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), words=4, bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of every document that stand in a benchmark passage, and whose passages they are."""
    found = decontamination.find_benchmark(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    items = F.col("found.items")
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A four-byte code for every usable vector, its error, and that of all vectors with its label."""
    vectors = table(spark, data_dir, "embeddings")
    books = codes.learn(vectors)
    coded = vectors.select("vec_id", "label", books.encode("embedding").alias("coded")).where("coded is not null")
    coded = coded.select("vec_id", "label", F.lower(F.hex("coded.code")).alias("code"), F.col("coded.error").alias("error")).checkpoint()
    labels = broadcast_if_small(coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
