"""Train a toxicity classifier on labelled documents and use it to score a corpus."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlex.llm.batches import iter_chunks
from forumlex.llm.documents import BROADCAST_BYTES, null_as_empty, select_texts
from forumlex.llm.sampling import sample_bottom_k
from forumlex.llm.subword_model import Bags, SubwordClassifier
from forumlex.plans.joins import lookup_join
from forumlex.sources.scratch import materialize

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 40 * 2**20
_BYTES_PER_BATCH = 2 * 2**20


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 25% split held out for evaluation."""
    return (F.crc32(F.col(id_col).cast("string")) % 4).eqNullSafe(2)


def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> SubwordClassifier | None:
    """Fit a classifier to ``labels.toxic``, or return None if no document has a label.

    Training runs on the driver, using a deterministic sample of at most ``max_rows`` whole texts
    and ``max_bytes`` in total. Null ids and labels are ignored, a document is toxic if any of its
    labels is positive, and rows are deduplicated.
    """
    labels_by_doc = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = labels_by_doc.agg(
        F.max(F.col("toxic").cast("boolean")).cast("int").alias("toxic")
    )
    matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = sample_bottom_k(matched_labels, F.xxhash64("doc_id"), max_rows)
    labelled = lookup_join(
        select_texts(docs), sampled_labels, ["doc_id"], "inner", BROADCAST_BYTES
    )
    sampling_cols = {
        "draw": F.xxhash64("doc_id", "text"),
        "size": F.octet_length("text"),
    }
    deduplicated = (
        labelled.withColumns(sampling_cols).where(F.col("size") <= max_bytes).distinct()
    )
    candidates = materialize(deduplicated, "labelled")

    sizes = candidates.select("draw", "size").orderBy("draw").limit(max_rows).toPandas()
    selected_hashes = sizes["draw"][sizes["size"].astype("int64").cumsum() <= max_bytes]
    if selected_hashes.empty:
        return None
    sample = (
        candidates.where(F.col("draw") <= int(selected_hashes.max()))
        .toArrow()
        .sort_by("draw")
    )
    total_bytes = int(sample["size"].to_numpy().sum())
    batch_bytes = total_bytes // (total_bytes // _BYTES_PER_BATCH + 1) + 1
    batches = iter_chunks(sample.to_batches(), "text", batch_bytes)
    model = SubwordClassifier()
    model.fit([(batch["text"], batch["toxic"].to_numpy()) for batch in batches])
    return model


def score_toxicity(
    docs: DataFrame, model: SubwordClassifier | None, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and ``predicted`` (1 if score >= threshold) per row.

    Scores depend only on the full text. Null and empty texts are scored from the bias term alone.
    If ``model`` is None, every score is 0.
    """
    scored = docs.select("doc_id", _toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def remove_toxic_documents(
    docs: DataFrame, model: SubwordClassifier | None, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows that score below the threshold, preserving all columns."""
    return docs.where(_toxicity_score(docs, model) < threshold)


def _toxicity_score(docs: DataFrame, model: SubwordClassifier | None) -> Column:
    if model is None:
        return F.lit(0.0)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})], "text")
        chunk_scores = [
            pa.array(broadcast_model.value.probabilities(Bags(chunk["text"])))
            for chunk in chunks
        ]
        return pa.chunked_array(chunk_scores, pa.float64()).combine_chunks()

    return score(null_as_empty("text"))
