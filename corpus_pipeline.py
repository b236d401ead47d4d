"""From raw documents to packed training sequences: toxicity, near duplicates, repeats, packing.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT

The data folder contains ``documents.parquet`` and ``labels.parquet``. Null and empty texts pass all
filters and are packed as a single end token. Duplicate rows are removed in the second stage.
Extra columns are preserved until packing, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlex.jobs.launch import job_session
from forumlex.llm.encoding import resolve_tokenizer_path
from forumlex.llm.jaccard import remove_near_duplicates
from forumlex.llm.packing import pack_documents, assemble_sequences
from forumlex.llm.queries import BYTE_TOKENIZER, toxicity_model
from forumlex.llm.repeats import remove_repeated_spans
from forumlex.llm.toxicity import remove_toxic_documents
from forumlex.plans.partitioning import spread
from forumlex.sources.scratch import materialize_step
from forumlex.sources.tables import read_table

# Low enough to match fifty words of prose, high enough to skip stock phrases and licence lines.
REPEAT_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    return remove_toxic_documents(spread(docs), toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard 0.8 on five-word shingles)."""
    return remove_near_duplicates(spread(docs))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans and drop documents that consist entirely of them."""
    deduplicated = remove_repeated_spans(spread(docs), REPEAT_BYTES)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, with_ids: bool = False
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    return pack_documents(
        spread(docs),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=0,
        with_ids=with_ids,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in order, materializing each stage's output."""
    return _apply_stages(STAGES, spark, sf_dir)


def build_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per sequence with its token ids, packed as in :func:`run`."""
    docs = _apply_stages(STAGES[:-1], spark, sf_dir)
    return assemble_sequences(pack(spark, docs, sf_dir, with_ids=True))


def _apply_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialize_step(spark, name, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with the documents and their labels")
    parser.add_argument("output", help="new folder for the training sequences")
    args = parser.parse_args()
    with job_session("corpus-pipeline") as spark:
        build_training_sequences(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
