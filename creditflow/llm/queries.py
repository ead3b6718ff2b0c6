"""The text jobs over a folder of tables, with the settings used in production.

Each takes ``(spark, root)``; ``root`` holds one Parquet table per input.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm import (chat_format, exact_dedup, labels, mixing, near_dedup, packing, passages, quality,
                            ranked_search, token_files, toxicity, vector_search, web_archive)
from creditflow.llm.words import letter_share, word_count
from creditflow.session import scratch_path
from creditflow.sources.tables import read_table

QUALITY_LIMIT, TOXICITY_LIMIT = 0.3, 0.5


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document, with
    sources weighted 3, 1, 2 in turn and documents preferred by their share of letters."""
    docs = read_table(spark, root, "documents")
    mix = mixing.mix_sources(docs, word_count(F.col("text")), letter_share(F.col("text")))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def token_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document as token ids and return each one's place, length and checksum as
    read from the files.  ``tokenizers`` is the folder of tokenizer files (default: TOKENIZER_DIR)."""
    folder = scratch_path(spark, "tokens")
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(read_table(spark, root, "documents"), folder, tokenizer, end_id=2)
    return token_files.token_index(spark, folder)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to web archives and return the records read from them."""
    pages = web_archive.mark_revisits(read_table(spark, root, "pages"))
    packages = web_archive.write_archives(pages, scratch_path(spark, "archives"))
    return web_archive.read_archives(packages, payload=False)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, root, "documents")
    forest = quality.fit_quality(docs, read_table(spark, root, "labels"))
    return (docs.select("doc_id", labels.held_out(F.col("doc_id")).alias("held_out"),
                        quality.quality_score(F.col("text"), forest).alias("score"))
            .withColumn("predicted", (F.col("score") >= QUALITY_LIMIT).cast("int")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 rows with the largest inner product for every 20th embedding, on a grid of 1/64."""
    grid = read_table(spark, root, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), None)
                              .otherwise(F.floor(x.cast("double") * 64).cast("double"))).alias("embedding"))
    return vector_search.top_matches(grid, F.col("vec_id") % 20 == 0)


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words, those removed because they repeat an earlier document, and the
    checksum of what is left."""
    return (passages.remove_repeats(read_table(spark, root, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def equal_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays among those of equal text."""
    return (exact_dedup.mark_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, root, "documents")
    model = toxicity.fit_toxicity(docs, read_table(spark, root, "labels"))
    return (docs.select("doc_id", labels.held_out(F.col("doc_id")).alias("held_out"),
                        toxicity.toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXICITY_LIMIT).cast("int")))


def similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and its group of near duplicates."""
    return (near_dedup.near_duplicates(read_table(spark, root, "documents"))
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 512 to 8192 words."""
    docs = read_table(spark, root, "documents").select("doc_id", word_count(F.col("text")).alias("length"))
    return packing.pack_documents(docs)


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Conversations of text turns as formatted chats, described by what is read back from them."""
    chats = chat_format.format_chats(turns.withColumn("parts", chat_format.only_text(F.col("text"))))
    read = chats.select("conv_id", chat_format.chat_text(F.col("segments")).alias("chat"),
                        chat_format.trained_text(F.col("segments")).alias("loss"))

    def turn_text(turn: Column) -> Column:
        return F.concat(turn.role, F.lit("\n"), F.array_join(F.transform(turn.parts, lambda part: part.text), ""), F.lit("\n"))

    return read.withColumn("turns", chat_format.read_turns(F.col("chat"))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", turn_text), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("chat").cast("long").alias("formatted_chars"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
