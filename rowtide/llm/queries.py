"""The operators over landed tables: each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import merkle, near_vectors, nearest, neural_lm, packing, quality, ranked_search, sentencepieces, shards, shingle_join, token_store, toxicity, warc
from rowtide.llm.labelled import held_out
from rowtide.llm.tables import load
from rowtide.session import new_work_dir


def _tokenizer(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def web_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC records, repeats as revisits, and report the records as read back."""
    archives = warc.write_archives(load(spark, tables_dir, "pages"), new_work_dir(spark, "warc"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.9 or more; one row per vector with its component."""
    return near_vectors.near_vectors(load(spark, tables_dir, "embeddings"), 0.9)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors by inner product, for every vector whose id 20 divides."""
    vectors = load(spark, tables_dir, "embeddings")
    return nearest.nearest(vectors, vectors.filter("vec_id % 20 = 0"), 20)


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids in wavelet-matrix shards; report them as read back."""
    written = token_store.write_tokens(
        load(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), new_work_dir(spark, "tokens"), end_id=2
    )
    return token_store.read_tokens(written).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def sentencepiece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents to SentencePiece ids and decode them; digests of both."""
    coded = sentencepieces.encode_and_decode(load(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def _judged(scored: DataFrame, score: str, least: float) -> DataFrame:
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col(score).alias("score"), (F.col(score) >= least).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn toxicity from the labelled documents that are not held out, and score all documents."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    chain = toxicity.learn(docs, load(spark, tables_dir, "labels"))
    return _judged(toxicity.score_toxicity(docs, chain), "toxic_score", 0.7)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn quality from the labelled documents that are not held out, and score all documents."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.learn(docs, load(spark, tables_dir, "labels"))
    return _judged(quality.score_quality(docs, model), "quality_score", 0.5)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread all documents over 24 shards of nearly equal bytes by a stored slot map."""
    placed = shards.shard_documents(load(spark, tables_dir, "documents"), 24, new_work_dir(spark, "slot-map"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return shingle_join.similar_documents(load(spark, tables_dir, "documents"), 4, 85)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens; one row per piece."""
    pieces = packing.cut_pieces(load(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), 2048, end_id=0)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 2048)


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash all documents into a Merkle tree by language and check every row against the root.

    In a third of the rows, chosen by their id, the text is put in lower case
    before the check, which then fails unless that changes nothing.
    """
    docs = load(spark, tables_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = [F.translate("text", ascii_uppercase, ascii_lowercase) if f == "text" else F.col(f) for f in fields]
    altered = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 0
    found = docs.withColumn("found", F.when(altered, merkle.row_digest(lowered)))
    proved = merkle.prove(found, fields, extra=["found"])
    root = merkle.folded(F.coalesce("found", "leaf"), "proof")
    return proved.select(
        "doc_id", "leaf", "subroot", "root", merkle.digest(merkle.siblings_text("proof")).alias("proof_sha256"), root.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 documents that match the words of each benchmark item best."""
    return ranked_search.search(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"), 10)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of all documents by a model learned from four fifths of them."""
    docs = load(spark, tables_dir, "documents")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 1
    return neural_lm.score_texts(docs, held_out)
