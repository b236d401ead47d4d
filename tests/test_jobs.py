"""End-to-end tests of the jobs, from CLI arguments to output files, on synthetic comments."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from forumlex.__main__ import main
from forumlex.jobs import backfill, cross_check, sample, store
from forumlex.operators import ranking
from forumlex.operators.cleaning import kept_comments
from forumlex.operators.sampling import sample_comments
from forumlex.schema import RANKING_COLUMNS
from forumlex.sources.csv_files import (
    MULTILINE_OPTIONS,
    csv_writer,
    read_csv,
    read_ranking,
)
from forumlex.sources.tables import read_table
from tests.costs import measured
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    configured,
    collect_rows,
)

COMMENTS = """\
year,id,body,subreddit,score
2021,1,"Tulip, roses and a tulip",garden,4
2021,2,roses aster,garden,1
2020,3,weeds,yard,-2
2020,4,[deleted],yard,7
20x0,5,weeds,yard,7
a fragment of a damaged record
"""
RANKING = [
    list(RANKING_COLUMNS),
    ["2020", "yard", "1", "-2.0", "weeds", "1", "1", "1.0", "1"],
    ["2021", "garden", "2", "2.5", "roses", "2", "5", "0.4", "1"],
    ["2021", "garden", "2", "2.5", "tulip", "2", "5", "0.4", "2"],
    ["2021", "garden", "2", "2.5", "aster", "1", "5", "0.2", "3"],
]


@pytest.fixture
def run(spark, tmp_path):
    """Write the default input to ``tmp_path`` and return a job runner using that base path."""
    (tmp_path / "datasets").mkdir()
    (tmp_path / "datasets" / "sample.csv").write_text(COMMENTS)
    return lambda *args: main([*args, "--base", str(tmp_path)])


def read_single_csv(directory: Path) -> list[list[str]]:
    (part_file,) = directory.glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file, doublequote=False, escapechar="\\"))


@pytest.mark.parametrize(
    ("arguments", "folder"),
    [
        (["top-words"], "top-words"),
        (
            ["top-words", "--strategy", "rank_first", "--cache", "--partitions", "5"],
            "top-words",
        ),
        (["baseline"], "top-words-baseline"),
    ],
)
def test_jobs_write_single_sorted_file_by_default(run, tmp_path, arguments, folder):
    assert run(*arguments) == 0
    assert read_single_csv(tmp_path / "output" / folder) == RANKING


@pytest.mark.parametrize(("top_n", "lines"), [("1", 3), ("0", 1), ("-1", 1)])
def test_rerun_overwrites_output_directory(run, tmp_path, top_n, lines):
    (tmp_path / "result").mkdir()
    (tmp_path / "result" / "left-over.csv").write_text("from a run that was stopped")
    run("top-words", "datasets", (tmp_path / "result").as_uri(), top_n)
    assert read_single_csv(tmp_path / "result") == RANKING[:lines]


def test_many_files_output_is_globally_sorted(run, tmp_path):
    run("top-words", "datasets", "result", "--many-files")
    part_files = sorted((tmp_path / "result").glob("*.csv"))
    lines = [line for path in part_files for line in path.read_text().splitlines()[1:]]
    assert lines == [",".join(row) for row in RANKING[1:]]


def test_tokenizer_is_configurable(run, tmp_path):
    (tmp_path / "pets.csv").write_text(
        "subreddit;body;score;year\npets;the cat and a dog;1;2020"
    )
    (tmp_path / "stop.txt").write_text(" Dog\n\n")
    options = [
        "--min-length",
        "3",
        "--stop-words",
        "stop.txt",
        "--csv-option",
        "sep",
        ";",
    ]
    run("top-words", "pets.csv", "result", *options)
    assert [row[4] for row in read_single_csv(tmp_path / "result")] == ["word", "cat"]


def test_edge_case_values_round_trip_through_csv(spark, run, tmp_path, awkward_tables):
    csv_writer(read_table(spark, awkward_tables, "forum_comments")).csv(
        str(tmp_path / "input")
    )
    run("top-words", "input", "result", "--multiline")
    output_df = read_ranking(spark, str(tmp_path / "result"))
    assert_matches_statement(output_df, "top_words", awkward_tables)


@pytest.mark.parametrize(
    "arguments",
    [
        ["no-such-job"],
        ["top-words", "datasets", "result", "ten"],
        ["compare", "datasets"],
        ["compare", "datasets", "missing"],
        ["report", "top_words", "tables", "datasets"],
        ["stream", "watch-alerts", "input", "state"],
        ["stream", "current-activity", "input", "state"],
    ],
)
def test_rejects_invalid_arguments(run, arguments):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments)


def test_missing_column_raises_and_preserves_previous_output(run, tmp_path):
    run("top-words", "datasets", "result")
    (tmp_path / "no_score.csv").write_text("subreddit,body,year\ngarden,roses,2020")
    with pytest.raises(AnalysisException, match="score"):
        run("top-words", "no_score.csv", "result")
    assert read_single_csv(tmp_path / "result") == RANKING


def test_rejects_output_path_containing_input(run, tmp_path):
    with pytest.raises(ValueError, match="inside the output"):
        run("top-words", "datasets/sample.csv", "datasets")
    assert (tmp_path / "datasets" / "sample.csv").exists()


def test_cross_check_and_compare_report_matching_outputs(run, capsys):
    assert run("cross-check", "datasets", "both") == 0
    assert "same 4 rows" in capsys.readouterr().out
    assert run("compare", "both/baseline", "both/main") == 0
    assert "identical" in capsys.readouterr().out


def test_cross_check_and_compare_fail_on_mismatch(run, capsys, monkeypatch):
    monkeypatch.setitem(
        ranking.STRATEGIES, "one_pass", lambda df, _: ranking.top_words(df, 1)
    )
    assert run("cross-check", "datasets", "both") == 1
    assert run("compare", "both/baseline", "both/main") == 1
    assert "2 rows only in A, 0 only in B" in capsys.readouterr().out


def test_cross_check_scans_input_once_and_unpersists(spark, tmp_path):
    input_path = tmp_path / "comments.csv"
    input_path.write_text(COMMENTS + "2020,3,weeds,yard,-2\n" * 1000)
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with measured(spark, tmp_path) as metrics:
        summary = collect_rows(
            cross_check.run(spark, str(input_path), str(tmp_path / "both"))
        )
    assert summary == [(4, 4, 0, 0, True)]
    assert 1000 < sum(metrics.read) < 1500
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


@pytest.mark.parametrize(
    ("valid", "lines"), [(COMMENTS, 5), (COMMENTS.splitlines(True)[0], 1)]
)
def test_cross_check_drops_rows_without_keys_or_tokens(spark, tmp_path, valid, lines):
    csv_path = tmp_path / "comments.csv"
    csv_path.write_text(
        f"{valid}2020,3,,yard,1\n2020,3,roses,,1\n,3,roses,yard,1\n2020,3,a,yard,1"
    )
    summary_df = cross_check.run(spark, str(csv_path), str(tmp_path / "both"))
    assert collect_rows(summary_df) == [(lines - 1, lines - 1, 0, 0, True)]
    for job in ("baseline", "main"):
        assert read_single_csv(tmp_path / "both" / job) == RANKING[:lines]


def test_cross_check_counts_mismatched_rows(spark, tmp_path, monkeypatch):
    def faulty_strategy(comments_df, _):
        top_words_df = ranking.top_words(comments_df, 2)
        noisy_df = top_words_df.withColumn("avg_score", top_words_df.avg_score + 1e-12)
        return noisy_df.union(noisy_df)

    monkeypatch.setitem(ranking.STRATEGIES, "one_pass", faulty_strategy)
    (tmp_path / "comments.csv").write_text(COMMENTS)
    summary_df = cross_check.run(
        spark, str(tmp_path / "comments.csv"), str(tmp_path / "both")
    )
    assert collect_rows(summary_df) == [(4, 6, 1, 3, False)]


def test_dumps_are_parsed_with_per_file_headers(spark, run, tmp_path):
    malformed_line = 'yard,weeds "weeds,-2,2020'
    (tmp_path / "datasets" / "other.csv").write_text(
        f"subreddit,body,score,year\n{malformed_line}"
    )
    run("dump-top-words", "datasets", "strict")
    assert read_single_csv(tmp_path / "strict") == RANKING
    (row,) = spark.read.parquet(str(tmp_path / "strict-quarantine")).collect()
    assert (Path(row.file_name).name, row.line_no, row.line) == (
        "other.csv",
        2,
        malformed_line,
    )
    run("dump-top-words", "datasets", "lenient", "--lenient")
    assert read_single_csv(tmp_path / "lenient")[1][:6] == [
        "2020",
        "yard",
        "2",
        "-2.0",
        "weeds",
        "3",
    ]


def test_store_job_is_idempotent(spark, run, tmp_path, awkward_tables):
    for _ in range(2):
        run("store", f"{awkward_tables}/forum_comments.parquet", "store")
    path = str(tmp_path / "store")
    valid_df = store.read_store(spark, path)
    rejected_df = store.read_quarantine(spark, path)
    assert_matches_statement(valid_df, "tokenized_comments", awkward_tables)
    assert_matches_statement(rejected_df, "rejected_comments", awkward_tables)
    assert (tmp_path / "store" / "comments" / "year=2020").is_dir()


def test_compaction_writes_one_file_per_small_partition(
    spark, run, tmp_path, awkward_tables
):
    raw_df = read_table(spark, awkward_tables, "forum_comments")
    raw_df.repartition(4).write.parquet(str(tmp_path / "mixed"))
    assert run("store", "mixed", "store", "--compact") == 0
    stored_df = store.read_store(spark, str(tmp_path / "store"))
    assert_matches_statement(stored_df, "tokenized_comments", awkward_tables)
    assert len(stored_df.inputFiles()) == stored_df.select("year").distinct().count()


@pytest.mark.parametrize(
    "job", [["top-words"], ["baseline"], ["dump-top-words", "--lenient"]]
)
def test_jobs_tolerate_line_with_too_many_fields(run, tmp_path, job):
    (tmp_path / "datasets" / "sample.csv").write_text(COMMENTS + "x," * 21_000)
    assert run(*job, "datasets", "result") == 0
    assert read_single_csv(tmp_path / "result") == RANKING


def test_multi_file_outputs_can_be_compared_by_line(spark, run, tmp_path):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert run("dump-top-words", "datasets", "dumped", "--many-files") == 0
        assert run("cross-check", "datasets", "checked", "--many-files") == 0
    assert all(
        len([*tmp_path.glob(f"{name}/*.csv")]) > 1
        for name in ("dumped", "checked/main")
    )
    assert run("compare", "dumped", "checked/main", "--by-line") == 0


def test_backfill_writes_sorted_partition_per_year(run, tmp_path):
    run("backfill", "datasets", "by-year")
    assert read_single_csv(tmp_path / "by-year/years/for_year=2021") == [
        RANKING[0],
        *RANKING[2:],
    ]


def test_interrupted_backfill_resumes(spark, tmp_path, awkward_tables, monkeypatch):
    publish_years = backfill.publish_years

    def publish_then_interrupt(*args):
        publish_years(*args)
        raise InterruptedError

    raw_df = read_table(spark, awkward_tables, "forum_comments")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill, "publish_years", publish_then_interrupt)
        backfill.run(raw_df, str(tmp_path))
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.glob("years/*/*.csv")}
    partial_file = tmp_path / "years" / "for_year=2021" / "half-written.csv"
    partial_file.parent.mkdir()
    partial_file.write_text("year,subreddit\n2021,gar")

    with pytest.raises(ValueError, match="top_n = 10"):
        backfill.run(raw_df, str(tmp_path), top_n=1)
    summary_df = backfill.run(
        raw_df.filter("boolean(raise_error('read again'))"), str(tmp_path)
    )
    assert_matches_statement(summary_df, "top_words_yearly_backfill", awkward_tables)
    assert mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items()
    )
    assert not partial_file.exists()


def test_sampling_depends_only_on_seed_and_id(spark):
    def sample_ids(df, seed):
        return {row.id for row in sample_comments(df, 0.05, seed, "id").collect()}

    first_ids = sample_ids(spark.range(20_000), 1)
    assert abs(len(first_ids) - 1000) < 120
    assert first_ids == {
        n for n in sample_ids(spark.range(30_000).repartition(3), 1) if n < 20_000
    }
    assert len(first_ids & sample_ids(spark.range(20_000), 2)) < 100
    with pytest.raises(ValueError, match="fraction"):
        sample_comments(spark.range(1), 5, 1)


def test_sample_includes_all_rows_per_id_and_can_be_ranked(
    spark, run, tmp_path, small_tables
):
    raw_df = read_table(spark, small_tables, "forum_comments")
    sample_df = sample.run(raw_df, str(tmp_path / "first"), 0.3, 4)
    ids = [row.comment_id for row in sample_df.collect()]
    assert_same_rows(
        sample_df,
        collect_rows(
            raw_df.filter(raw_df.comment_id.isin(ids)).select(sample_df.columns)
        ),
    )
    table_path = f"{small_tables}/forum_comments.parquet"
    run("sample", table_path, "second", "--fraction", "0.3", "--seed", "4")
    output_df = read_csv(spark, str(tmp_path / "second"), MULTILINE_OPTIONS)
    assert sorted(int(row.comment_id) for row in output_df.collect()) == sorted(ids)
    assert run("top-words", "second", "result") == 0
    expected = collect_rows(ranking.top_words(kept_comments(sample_df)))
    assert_same_rows(read_ranking(spark, str(tmp_path / "result")), expected)


def test_report_is_written_as_parquet(spark, run, tmp_path, awkward_tables):
    run("report", "group_activity", awkward_tables, "report")
    output_df = spark.read.parquet(str(tmp_path / "report"))
    assert_matches_statement(output_df, "group_activity", awkward_tables)


def test_incremental_and_streaming_tables_can_be_exported(
    spark, run, tmp_path, awkward_tables
):
    history = f"{awkward_tables}/forum_comments.parquet"
    updates = f"{awkward_tables}/comment_updates.parquet"
    run("update", "activity", history, updates, "a", "--export", "updated")
    run(
        "stream",
        "current-activity",
        updates,
        "b",
        "--history",
        history,
        "--export",
        "streamed",
    )
    for export_dir in ("updated", "streamed"):
        output_df = spark.read.parquet(str(tmp_path / export_dir))
        assert_matches_statement(output_df, "stream_current_activity", awkward_tables)
