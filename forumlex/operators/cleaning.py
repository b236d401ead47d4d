"""Parsing, validation and tokenization of raw comment records.

A row is *valid* if it has a subreddit, a body that is not a tombstone, a score and a year. It is
*kept* if it is valid and its body has at least one token. All other rows are *rejected*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlex.functions.numbers import parse_double, parse_int
from forumlex.functions.text import trim
from forumlex.functions.tokenizer import DEFAULT_TOKENIZER, Tokenizer
from forumlex.plans.barrier import with_columns_once
from forumlex.plans.joins import lookup_join
from forumlex.schema import INPUT_COLUMNS
from forumlex.sources.scratch import with_row_ids

# Placeholder bodies that the forum uses for deleted comments.
TOMBSTONES = ("[deleted]", "[removed]")

# Stop word lists up to this size are inlined in the query plan; larger ones use an anti join.
MAX_INLINE_STOP_WORDS = 5_000


def valid_comments(raw: DataFrame) -> DataFrame:
    """Return valid rows with subreddit and body trimmed, score and year parsed, the rest as is."""
    non_null = raw.filter(" AND ".join(f"{name} IS NOT NULL" for name in INPUT_COLUMNS))
    return _parse(non_null).filter(F.isnull(_rejection_reason()))


def kept_comments(
    raw: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return valid comments that have at least one token, adding a ``tokens`` column."""
    return with_tokens(valid_comments(raw), "body", tokenizer)


def clean_without_tokenizing(
    raw: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return the same rows as :func:`kept_comments` without the cost of computing ``tokens``."""
    return valid_comments(raw).filter(tokenizer.has_token("body"))


def rejected_comments(
    raw: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return the raw rows dropped by :func:`kept_comments`, with the first matching ``reason``."""
    no_tokens = F.when(~tokenizer.has_token("body"), "no_tokens")
    parsed = _parse(raw.select(F.struct("*").alias("original"), *INPUT_COLUMNS))
    flagged = with_columns_once(
        parsed, {"reason": F.coalesce(_rejection_reason(), no_tokens)}
    )
    return flagged.filter(F.isnotnull("reason")).select("original.*", "reason")


def parse_with_token_counts(
    raw: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Parse all rows on a best-effort basis and add ``token_count`` (0 for rejected rows)."""
    token_count = F.when(
        F.isnull(_rejection_reason()), F.size(tokenizer.tokens("body"))
    ).otherwise(0)
    return _parse(raw).withColumn("token_count", token_count)


def with_tokens(
    df: DataFrame, text_col: str, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Tokenize ``text_col`` into a ``tokens`` column and drop rows with no tokens."""
    tokenized = df.withColumn("tokens", tokenizer.tokens(text_col))
    # Spark would push a filter on the tokens below the projection and tokenize twice.
    # Exploding an array of at most one non-empty token list drops the same rows in one evaluation.
    non_empty = F.when(F.size("tokens") > 0, F.array("tokens"))
    return tokenized.withColumn("tokens", F.explode(non_empty))


def with_tokens_except(
    df: DataFrame,
    text_col: str,
    stop_words: DataFrame,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
    max_inline: int = MAX_INLINE_STOP_WORDS,
) -> DataFrame:
    """Like :func:`with_tokens`, but also remove the words in ``stop_words`` (column ``word``).

    ``text_col`` is dropped so that it is never materialized or shuffled.
    """
    inline_words = [row.word for row in stop_words.take(max_inline + 1)]
    if len(inline_words) <= max_inline:
        return with_tokens(df, text_col, tokenizer.also_stopping(inline_words)).drop(
            text_col
        )

    with_ids = with_row_ids(with_tokens(df, text_col, tokenizer).drop(text_col), "_row")
    words = with_ids.select("_row", F.posexplode("tokens").alias("position", "word"))
    filtered_tokens = (
        lookup_join(words, stop_words, ["word"], "left_anti")
        .groupBy("_row")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "word")))["word"].alias(
                "tokens"
            )
        )
    )
    return with_ids.drop("tokens").join(filtered_tokens, "_row").drop("_row")


def _parse(raw: DataFrame) -> DataFrame:
    parsed_columns = {
        "subreddit": trim("subreddit"),
        "body": trim("body"),
        "score": parse_double(F.col("score")),
        "year": parse_int(F.col("year")),
    }
    return with_columns_once(raw, parsed_columns)


def _rejection_reason() -> Column:
    """Return the first validation failure for a parsed row, or null if the row is valid."""
    return (
        F.when(F.isnull("subreddit") | (F.col("subreddit") == ""), "no_subreddit")
        .when(F.isnull("body") | (F.col("body") == ""), "no_body")
        .when(F.col("body").isin(*TOMBSTONES), "tombstone")
        .when(F.isnull("score"), "bad_score")
        .when(F.isnull("year"), "bad_year")
    )
