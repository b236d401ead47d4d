"""Tests for building and searching the inverted index. All comments are synthetic."""

import pytest
from pyspark.sql import functions as F

from forumlex.__main__ import main
from forumlex.jobs import concordance
from tests.costs import measured
from tests.interruptions import stop_before_commit
from tests.support import RAW_SCHEMA, assert_same_rows, configured


@pytest.fixture
def raw(spark):
    bodies = [
        (1, "Ha, ha http://ha ha! One two three four roses"),
        (2, "roses"),
        (2, "roses"),
    ]
    rows = [(n, "garden", body, "1", "2020") for n, body in [*bodies, (3, "ha ha")]]
    return spark.createDataFrame(rows, f"comment_id bigint, {RAW_SCHEMA}")


def test_search_returns_words_and_overlapping_phrases_with_context(
    spark, tmp_path, raw
):
    raw.write.parquet(str(tmp_path / "comments"))
    (tmp_path / "terms").write_text("HA HA\nroses\nha roses\nha unused\n")
    for args in (["--comments", "comments"], ["--terms", "terms", "--output", "uses"]):
        assert main(["concordance", "index", *args, "--base", str(tmp_path)]) == 0
    expected = [
        ("ha ha", 1, 1, "", "ha one two three four"),
        ("ha ha", 1, 2, "ha", "one two three four roses"),
        ("roses", 1, 8, "ha one two three four", ""),
        *[("roses", 2, 1, "", "")] * 2,
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "uses")).drop("year", "subreddit"), expected
    )


def test_incomplete_index_is_rejected_and_rebuild_adds_no_duplicates(
    spark, tmp_path, raw
):
    terms_df = spark.createDataFrame([("roses",)], "word string")
    with stop_before_commit(1), pytest.raises(InterruptedError):
        concordance.build_index(raw, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        concordance.search(str(tmp_path), terms_df)
    concordance.build_index(raw, str(tmp_path))
    assert concordance.search(str(tmp_path), terms_df).count() == 3


def test_sort_parallelism_scales_with_token_count(spark, tmp_path, raw, monkeypatch):
    monkeypatch.setattr(concordance, "TOKENS_PER_PORTION", 5_000, raising=False)
    words = [
        f"roses{first}{second}" for first in "abcdefghij" for second in "abcdefghij"
    ]
    overrides = {
        "comment_id": F.expr("explode(sequence(1L, 600L))"),
        "body": F.lit(" ".join(words)),
    }
    with measured(spark, tmp_path) as metrics:
        concordance.build_index(
            raw.limit(1).withColumns(overrides), str(tmp_path / "index")
        )
    assert max(metrics.written) < 10_000
    postings_df = spark.read.parquet(str(tmp_path / "index" / "part=postings"))
    assert (postings_df.columns, postings_df.count()) == (["word", "passage"], 60_000)


def test_search_parallelism_scales_with_index_size(spark, tmp_path, raw, monkeypatch):
    monkeypatch.setattr(concordance, "FILE_BYTES_PER_PORTION", 200, raising=False)
    concordance.build_index(raw, str(tmp_path))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        matches_df = concordance.search(
            str(tmp_path), spark.createDataFrame([("roses",)], "word string")
        )
        assert matches_df.rdd.getNumPartitions() > int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        assert_same_rows(
            matches_df.select("comment_id", "position"), [(1, 8), (2, 1), (2, 1)]
        )


def test_rebuild_from_edge_case_or_empty_input_fully_overwrites_index(
    spark, tmp_path, raw
):
    rows = [
        *[(None, "yard", "roses")] * 2,
        (4, None, "roses"),
        (5, "yard", None),
        (6, "yard", ""),
    ]
    edge_case_df = spark.createDataFrame(
        [(*row, "1", "2020") for row in rows], raw.schema
    )
    terms_df = spark.createDataFrame([("roses",)], "word string")
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for comments_df, expected_ids in [
            (raw, [1, 2, 2]),
            (edge_case_df, [None, None]),
            (raw.limit(0), []),
        ]:
            concordance.build_index(comments_df, str(tmp_path))
            matches_df = concordance.search(str(tmp_path), terms_df)
            assert_same_rows(matches_df.select("comment_id"), zip(expected_ids))
