"""Build an inverted index of comments and list each occurrence of a word or phrase in context."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from forumlex.functions.tokenizer import extract_words
from forumlex.jobs.launch import JobParser, job_session
from forumlex.operators.cleaning import clean_without_tokenizing
from forumlex.plans.joins import fits_broadcast, lookup_join
from forumlex.plans.partitioning import (
    FILE_BYTES_PER_PORTION,
    TOKENS_PER_PORTION,
    shuffle_partitions,
    small_scans,
)
from forumlex.plans.pruning import SMALL_PAGE_OPTIONS, prune_by_keys
from forumlex.plans.top_k import first_per_group
from forumlex.schema import GROUP_KEYS
from forumlex.sources import paths
from forumlex.sources.scratch import materialize, with_row_ids
from forumlex.sources.tables import read_word_file

CONTEXT_WORDS = 5
_COMMIT_MARKER = "_COMMITTED"
_INDEX_SCHEMA = (
    "word string, passage bigint, comment_id bigint, year int, subreddit string, text string, "
    "part string"
)


def build_index(raw_comments: DataFrame, index_path: str) -> None:
    """Write all words of each cleaned comment as a passage, plus word-to-passage postings.

    Writing the passages overwrites the whole folder, and the commit marker is written only after
    the postings, so rerunning after an interruption is idempotent.
    """
    spark = raw_comments.sparkSession
    text = F.array_join(extract_words("body"), " ").alias("text")
    with small_scans(spark):
        passages = with_row_ids(
            clean_without_tokenizing(raw_comments).select(
                "comment_id", *GROUP_KEYS, text
            ),
            "passage",
        )
        num_words = _write_passages(passages, index_path)
        num_partitions = max(
            math.ceil(num_words / TOKENS_PER_PORTION),
            spark.sparkContext.defaultParallelism,
        )
        _write_postings(passages, index_path, num_partitions)
    paths.touch(spark, f"{index_path}/{_COMMIT_MARKER}")


def search(
    index_path: str, terms: DataFrame, context_words: int = CONTEXT_WORDS
) -> DataFrame:
    """Return each occurrence of the terms with its 1-based position and surrounding words.

    ``terms`` must contain lowercase terms in column ``word``. Only passages containing a term's
    rarest word are searched. Overlapping matches are all included.
    """
    spark = terms.sparkSession
    if not paths.exists(spark, f"{index_path}/{_COMMIT_MARKER}"):
        raise FileNotFoundError(f"there is no complete index in {index_path}")
    index = spark.read.schema(_INDEX_SCHEMA).parquet(index_path)
    exploded_terms = terms.select(
        F.col("word").alias("term"), F.explode(F.split("word", " ")).alias("word")
    )
    term_words = materialize(exploded_terms.distinct(), "terms")
    postings = prune_by_keys(
        index.filter("part = 'postings'"), term_words.select("word")
    )
    doc_frequencies = lookup_join(
        term_words, postings.groupBy("word").count(), ["word"], "left"
    )
    rarest_words = first_per_group(doc_frequencies, ["term"], ["count", "word"]).drop(
        "count"
    )
    candidates = materialize(
        lookup_join(postings.select("word", "passage"), rarest_words, ["word"]), "hits"
    )
    passages = prune_by_keys(
        index.filter("part = 'passages'"), candidates.select("passage")
    )
    passage_bytes = paths.size_in_bytes(spark, f"{index_path}/part=passages")
    num_partitions = math.ceil(passage_bytes / FILE_BYTES_PER_PORTION)
    if num_partitions > shuffle_partitions(spark) and not fits_broadcast(candidates):
        # The candidates' partition count sets how many tasks sort the passages for the join.
        candidates = candidates.repartition(num_partitions, "passage")

    def extract_phrase(start: Column, length: Column | int) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    term_length = F.col("size")
    position = F.col("position")
    word_positions = F.sequence(F.lit(1), F.size("words"))
    match_positions = F.filter(
        word_positions, lambda pos: extract_phrase(pos, term_length) == F.col("term")
    )
    left_length = F.least(position - 1, F.lit(context_words))
    return (
        passages.join(candidates.drop("word"), "passage")
        .withColumns(
            {"words": F.split("text", " "), "size": F.size(F.split("term", " "))}
        )
        .withColumn("position", F.explode_outer(match_positions))
        .dropna(subset="position")
        .select(
            "term",
            "comment_id",
            *GROUP_KEYS,
            "position",
            extract_phrase(position - left_length, left_length).alias("left_context"),
            extract_phrase(position + term_length, context_words).alias(
                "right_context"
            ),
        )
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job from the command line."""
    parser = JobParser("concordance", __doc__)
    parser.add_path("index", "folder of the word index")
    parser.add_path(
        "--comments", "Parquet table of raw comments to build the index from anew"
    )
    parser.add_path(
        "--terms", "text file of words and phrases to look up, one per line"
    )
    parser.add_path("--output", "new folder for the uses", "output/concordance")
    args = parser.parse_args(argv)
    if not (args.comments or args.terms):
        parser.error("give --comments, --terms or both")
    with job_session(parser.prog) as spark:
        parser.require_new(spark, args.terms and args.output)
        if args.comments:
            paths.validate_output_path(spark, args.comments, args.index)
            build_index(spark.read.parquet(args.comments), args.index)
        if args.terms:
            search(args.index, read_word_file(spark, args.terms)).write.parquet(
                args.output
            )
    return 0


def _write_passages(passages: DataFrame, index_path: str) -> int:
    """Overwrite the index with ``passages`` and return their total word count.

    Passage IDs already come in ascending runs, so searches can skip Parquet pages without a sort.
    """
    observation = Observation()
    observed_passages = passages.observe(
        observation, F.sum(F.size(F.split("text", " "))).alias("words")
    )
    writer = observed_passages.withColumn("part", F.lit("passages")).write.mode(
        "overwrite"
    )
    writer.options(partitionOverwriteMode="static", **SMALL_PAGE_OPTIONS).parquet(
        index_path, partitionBy="part"
    )
    return observation.get["words"] or 0


def _write_postings(passages: DataFrame, index_path: str, num_partitions: int) -> None:
    """Write one row per distinct (word, passage) pair, sorted by word, one file per partition."""
    words = F.explode(F.array_distinct(F.split("text", " "))).alias("word")
    postings = passages.select(words, "passage").repartitionByRange(
        num_partitions, "word", "passage"
    )
    writer = postings.sortWithinPartitions("word", "passage").write
    writer.options(maxRecordsPerFile=0, **SMALL_PAGE_OPTIONS).parquet(
        f"{index_path}/part=postings"
    )


if __name__ == "__main__":
    raise SystemExit(main())
