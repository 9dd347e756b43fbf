"""One function ``(spark, data_dir)`` per corpus query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm import clusters, exact_dedup, language, line_dedup, mixing, nearest, page_text, shingle_join, signature_forest, suffix_dedup
from wattlake.llm import sentencepiece_codec as codec
from wattlake.llm import token_counts as tokens


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and its text's digest."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its lines counted, its widely shared lines dropped and the rest digested."""
    kept = line_dedup.shared_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"), "keep")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words that a mix of all sources takes from it."""
    mix = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mix.select("doc.doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of shingles and the smallest document it is a near copy of."""
    return shingle_join.near_duplicates(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its predicted language, learned from labelled documents that are not held out."""
    docs = _table(spark, data_dir, "documents")
    found = language.identify(docs, language.learn(docs))
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "bits_per_byte")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another, with the first document that has them."""
    return suffix_dedup.repeated_passages(_table(spark, data_dir, "documents"))


def tokenizer_file(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def token_counts(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Every document with its number of tokens and words."""
    return tokens.count_tokens(_table(spark, data_dir, "documents"), tokenizer_file(model))


def encoded_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Every document's token ids, with the digest of the text that they decode to."""
    file = tokenizer_file(model)
    encoded = codec.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), file)
    back = codec.decode(encoded.withColumn("tokens", F.col("ids")), file)
    return back.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens", F.sha2("text", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text, without what its site repeats around it."""
    return page_text.main_text(_table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest.nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest document it is a near copy of, found by its signature, and whether it stays."""
    return signature_forest.near_copies(_table(spark, data_dir, "documents"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster of 40, its distance from the centroid and the clusters' inertia."""
    return clusters.cluster_vectors(_table(spark, data_dir, "embeddings"))
