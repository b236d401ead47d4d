"""The main job: rank words per year and subreddit, reading and writing CSV."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlex.functions.tokenizer import DEFAULT_TOKENIZER, Tokenizer
from forumlex.jobs.launch import DEFAULT_INPUT, JobParser, job_session
from forumlex.operators.cleaning import valid_comments, with_tokens, with_tokens_except
from forumlex.operators.ranking import STRATEGIES
from forumlex.plans.partitioning import cached
from forumlex.schema import DEFAULT_TOP_N
from forumlex.sources.csv_files import read_comments_csv, write_ranking
from forumlex.sources.paths import validate_output_path
from forumlex.sources.tables import read_word_file

DEFAULT_OUTPUT = "output/top-words"


@dataclass(frozen=True)
class Settings:
    """Options for reading, ranking and writing. Only the first four affect the result rows."""

    top_n: int = DEFAULT_TOP_N
    csv_options: Mapping[str, str] = field(default_factory=dict)
    tokenizer: Tokenizer = DEFAULT_TOKENIZER
    stop_word_file: str | None = None
    strategy: str = "one_pass"
    partitions: int | None = None
    cache: bool = False
    single_file: bool = True


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    settings: Settings = Settings(),
    comments: DataFrame | None = None,
) -> None:
    """Rank the words in the comments at ``input_path`` and overwrite ``output_path``.

    Runs on the same input can reuse ``comments`` from :func:`cleaned_once`.
    """
    validate_output_path(spark, input_path, output_path)
    if comments is None:
        comments = _read_kept(spark, input_path, settings)
    if settings.partitions:
        comments = comments.repartition(settings.partitions)
    with cached(comments) if settings.cache else nullcontext():
        ranking = STRATEGIES[settings.strategy](comments, settings.top_n)
        write_ranking(ranking, output_path, settings.single_file)


@contextmanager
def cleaned_once(
    spark: SparkSession, input_path: str, settings: Settings
) -> Iterator[DataFrame]:
    """Yield the cleaned, tokenized comments from ``input_path``, persisted until the block exits.

    They are persisted to executor disk only, and lost partitions are recomputed.
    """
    # Persist tokens as one string to avoid the padding and offset Spark stores per array element.
    comments = _read_kept(spark, input_path, settings).withColumn(
        "tokens", F.array_join("tokens", " ")
    )
    comments.persist(StorageLevel.DISK_ONLY)
    try:
        # Materialize the cache now so concurrent passes don't each compute uncached partitions.
        comments.count()
        yield comments.withColumn("tokens", F.split("tokens", " "))
    finally:
        comments.unpersist()


def main(
    argv: Sequence[str] | None = None,
    job: str = "top-words",
    default_output: str = DEFAULT_OUTPUT,
    default_strategy: str = "one_pass",
) -> int:
    """Run the job from the command line."""
    parser = JobParser(
        job, "Rank the words of every year and subreddit, from CSV to CSV."
    )
    parser.add_path("input", "headered CSV file or folder of comments", DEFAULT_INPUT)
    parser.add_path(
        "output", "folder for the ranking; its content is replaced", default_output
    )
    parser.add_top_n()
    parser.add_csv_options()
    parser.add_argument(
        "--min-length", type=int, default=5, help="fewest letters of a word"
    )
    parser.add_path("--stop-words", "text file of further stop words, one per line")
    parser.add_argument("--strategy", choices=STRATEGIES, default=default_strategy)
    parser.add_argument(
        "--partitions", type=int, help="redistribute the cleaned comments"
    )
    parser.add_argument(
        "--cache", action="store_true", help="clean once for a multi-pass strategy"
    )
    parser.add_many_files()
    args = parser.parse_args(argv)
    settings = Settings(
        top_n=args.top_n,
        csv_options=dict(args.csv_options),
        tokenizer=Tokenizer(args.min_length),
        stop_word_file=args.stop_words,
        strategy=args.strategy,
        partitions=args.partitions,
        cache=args.cache,
        single_file=args.single_file,
    )
    with job_session(parser.prog) as spark:
        run(spark, args.input, args.output, settings)
    return 0


def _read_kept(spark: SparkSession, path: str, settings: Settings) -> DataFrame:
    valid_rows = valid_comments(read_comments_csv(spark, path, settings.csv_options))
    if settings.stop_word_file is None:
        return with_tokens(valid_rows, "body", settings.tokenizer).drop("body")
    stop_words = read_word_file(spark, settings.stop_word_file)
    return with_tokens_except(valid_rows, "body", stop_words, settings.tokenizer)


if __name__ == "__main__":
    raise SystemExit(main())
