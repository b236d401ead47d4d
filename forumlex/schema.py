"""Column names and table schemas shared across the package.

A data directory contains these Parquet tables, each as ``<name>.parquet``:

* ``forum_comments``: one row per fetch of a comment, in ``COMMENT_SCHEMA``.
* ``comment_updates``: incremental batches of new and updated comments, in ``UPDATE_SCHEMA``.
* ``word_lists``: ``list_name`` (``stop`` or ``watch``) and ``word``, maintained manually.
* ``dump_lines``: raw CSV files as ``file_name``, ``line_no`` and ``line``.
* ``saved_run_a``, ``saved_run_b``: two archived rankings, with ``RANKING_COLUMNS`` as strings.
* ``documents``: other texts to rank, as ``lang``, ``source`` and ``text``.
"""

GROUP_KEYS = ("year", "subreddit")

DEFAULT_TOP_N = 10

# The raw string columns required for ranking; any other input column is ignored.
INPUT_COLUMNS = ("subreddit", "body", "score", "year")

COMMENT_SCHEMA = (
    "comment_id bigint, subreddit string, body string, score string, year string, "
    "author string, created_at timestamp_ntz, fetched_at timestamp_ntz"
)
UPDATE_SCHEMA = f"{COMMENT_SCHEMA}, delivered_on date"

CLEAN_COLUMNS = ("comment_id", "year", "subreddit", "score", "tokens")
CLEAN_SCHEMA = (
    "comment_id bigint, year int, subreddit string, score double, tokens array<string>"
)
REJECTED_SCHEMA = "comment_id bigint, subreddit string, body string, score string, year string, reason string"

RANKING_TYPES = {
    "year": "int",
    "subreddit": "string",
    "comments": "bigint",
    "avg_score": "double",
    "word": "string",
    "occurrences": "bigint",
    "total_tokens": "bigint",
    "relative_frequency": "double",
    "rank": "int",
}
RANKING_COLUMNS = tuple(RANKING_TYPES)
RANKING_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RANKING_TYPES.items()
)
RANKING_ORDER = ("year", "subreddit", "rank", "word")
