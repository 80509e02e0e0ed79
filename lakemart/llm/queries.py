"""Each operator over the whole tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import (
    byte_bpe,
    curve_search,
    exact_search,
    html_text,
    language,
    line_index,
    merkle,
    minhash,
    packing,
    quality,
    repeats,
    resampling,
    sharding,
)
from lakemart.sources.tables import read_source
from lakemart.sources.workspace import new_run_dir

SHARDS = 40
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = read_source(spark, folder, "documents").select("doc_id", "text")
    coded = byte_bpe.with_decoded_bytes(byte_bpe.with_token_ids(docs, ranks), ranks)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Long passages that documents share with earlier ones."""
    return repeats.repeated_passages(read_source(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest vectors of every twentieth one."""
    rows = read_source(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return curve_search.search(rows.where("id % 20 = 0"), rows, 20).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes; the map of slots is stored as version 1 of a new table."""
    records = read_source(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), sharding.slot_of(F.col("doc_id")).alias("bin"))
    maps = new_run_dir(spark, "shard-map")
    sharding.save_map(sharding.assign_slots(sharding.slot_bytes(records, "bin"), SHARDS), maps, 1)
    dealt = sharding.deal(records, sharding.load_map(spark, maps), "bin", ("doc_id", "text_crc32", "size"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        F.col("place").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth vector, after rounding to 1/256."""
    rows = read_source(spark, folder, "embeddings").where(exact_search.finite("embedding")).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return exact_search.search(rows.where("id % 50 = 0"), rows, 5).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    groups = minhash.near_duplicates(read_source(spark, folder, "documents"), length=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the lines that many share."""
    docs = read_source(spark, folder, "documents").select("doc_id", "text")
    common = line_index.common_lines(line_index.references(docs))
    return line_index.drop_common_lines(docs, common).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_text.with_main_text(read_source(spark, folder, "pages").select("page_id", "url", "html"), text="text")
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_source(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    model = language.fit(docs.where("not held_out"))
    return language.with_language(docs.select("doc_id", "text", "held_out"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096."""
    return packing.pack(read_source(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents with 20 words or more, drawn by how much they resemble the benchmark's texts."""
    return resampling.resample(read_source(spark, folder, "documents"), read_source(spark, folder, "benchmark"), percent=10, seed=2024)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether it is kept: long enough, not mostly repetition, and good by the rules' votes."""
    judged = quality.judge(read_source(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A proof for every document that it belongs to the dataset, tried on a changed copy of every seventh one."""
    docs = read_source(spark, folder, "documents")
    leaf = lambda n_chars: merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    manifest = merkle.build(docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
                                        F.when(changed, leaf(F.col("n_chars") + 1)).alias("changed")), "lang", "doc_id")
    proven = merkle.proofs(manifest).join(manifest.subroots.withColumnRenamed("digest", "subroot"), "branch")
    root = F.lit(manifest.root)
    return (proven.select("doc_id", "leaf", "subroot", root.alias("root"), merkle.path_digest().alias("proof_sha256"),
                          merkle.folded(F.coalesce("changed", "leaf")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == root))
