"""Queries that run each operator on a data directory, replacing large outputs with digests."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlex.llm.bpe import BytePairCodec
from forumlex.llm.embedding_dedup import cluster_embeddings
from forumlex.llm.encoding import resolve_tokenizer_path
from forumlex.llm.jaccard import cluster_near_duplicates
from forumlex.llm.packing import compute_checksums, pack_documents
from forumlex.llm.repeats import find_repeated_spans
from forumlex.llm.site_styles import extract_main_texts
from forumlex.llm.subword_model import SubwordClassifier
from forumlex.llm.token_shards import Shard, write_token_shards
from forumlex.llm.toxicity import is_held_out, score_toxicity, train_toxicity_classifier
from forumlex.plans.partitioning import spread
from forumlex.sources.scratch import scratch_path
from forumlex.sources.tables import read_documents, read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def token_shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, then read back each document's offset, token count and checksum."""

    def summarize_shard(shard: Shard, shard_offset: int) -> Iterator[dict]:
        yield {
            "doc_id": shard.doc_ids,
            "start": shard_offset + shard.offsets[:-1],
            "n_tokens": np.diff(shard.offsets),
            "ids_crc32": compute_checksums(shard.matrix.tokens(), shard.offsets),
        }

    docs = read_table(spark, data_dir, "documents")
    output_dir = scratch_path(spark, "tokens")
    shards = write_token_shards(
        docs, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1
    )
    return shards.map_shards(
        summarize_shard, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""
    return pack_documents(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=0,
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    return codec.decode(codec.encode(read_documents(spark, data_dir))).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    return cluster_near_duplicates(
        read_documents(spark, data_dir), width=4, similarity=0.85
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's repeated spans of at least 400 bytes and hash the remaining text."""
    n_removed = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return find_repeated_spans(read_documents(spark, data_dir), min_length=400).select(
        "doc_id",
        "n_bytes",
        n_removed.cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster within its label, at a cosine threshold of 0.93."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), cosine=0.93)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    texts = extract_main_texts(spread(read_table(spark, data_dir, "pages")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    scores = score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> SubwordClassifier | None:
    """Train the toxicity classifier on the labels in ``data_dir`` that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity_classifier(read_table(spark, data_dir, "documents"), labels)
