"""Tests for path resolution, CSV I/O, line numbering, scratch tables and incremental batch tables."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from forumlex.sources import paths
from forumlex.sources.batch_tables import BatchTable, CountTable, KeyedTable
from forumlex.sources.csv_files import (
    MULTILINE_OPTIONS,
    csv_writer,
    read_comments_csv,
    read_csv,
)
from forumlex.sources.lines import read_lines
from forumlex.sources.scratch import materialize, materialize_step, shared_folder
from tests.support import assert_same_rows, configured

SCHEMA = "key string, value bigint"


@pytest.mark.parametrize(
    ("base", "path", "resolved"),
    [
        ("/data", "in/comments.csv", "/data/in/comments.csv"),
        ("/data", "/elsewhere", "/elsewhere"),
        (".", "output", "output"),
        ("/data", "hdfs://cluster/comments", "hdfs://cluster/comments"),
        ("hdfs://cluster/forum/", "/output", "hdfs://cluster/forum/output"),
        ("hdfs://cluster", "file:/data/output", "file:/data/output"),
    ],
)
def test_resolves_non_uri_paths_against_base(base, path, resolved):
    assert paths.resolve(base, path) == resolved


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Generate random values containing CSV special characters.
    rng = random.Random(3)
    texts = [
        "".join(rng.choices('ab é,"\\\n\r\t#', k=rng.randint(1, 6)))
        for _ in range(2000)
    ]
    rows = list(zip(texts[::2], texts[1::2], map(str, range(1000))))
    csv_writer(spark.createDataFrame(rows, "a string, b string, n string")).csv(
        str(tmp_path)
    )
    assert_same_rows(read_csv(spark, str(tmp_path), MULTILINE_OPTIONS), rows)


@pytest.mark.parametrize("options", [{}, MULTILINE_OPTIONS])
@pytest.mark.parametrize(
    "text",
    [
        ",subreddit,body,score,year\n0,garden,roses,1,2020",
        "id,id,subreddit,body,score,year\n7,7,garden,roses,1,2020",
        "\ufeffsubreddit,body,score,year\r\ngarden,roses,1,2020\r\n",
        "\n\nyear,score,body,subreddit\n2020,1,roses,garden",
    ],
)
def test_resolves_columns_from_irregular_headers(spark, tmp_path, text, options):
    (tmp_path / "comments.csv").write_bytes(text.encode())
    comments_df = read_comments_csv(spark, str(tmp_path), options)
    assert_same_rows(comments_df, [("garden", "roses", "1", "2020")])


@pytest.mark.parametrize("options", [{}, MULTILINE_OPTIONS])
@pytest.mark.parametrize("extra", ["", ",", ",extra4"])
def test_rejects_files_with_inconsistent_column_order(spark, tmp_path, options, extra):
    (tmp_path / "a.csv").write_text(
        f"subreddit,body,score,year{extra}\ngarden,roses,1,2020"
    )
    (tmp_path / "b.csv").write_text(
        f"body,subreddit,score,year{extra}\nroses,garden,1,2020"
    )
    with pytest.raises((Py4JJavaError, ValueError), match="header"):
        read_comments_csv(spark, str(tmp_path), options).collect()


def test_line_numbers_are_consecutive_across_partitions(spark, tmp_path):
    files = {
        "long.csv": [f"line {n}" if n % 7 else "" for n in range(2000)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        rows = read_lines(spark, str(tmp_path)).collect()
    actual = sorted((Path(row.file_name).name, row.line_no, row.line) for row in rows)
    assert actual == [
        (name, *line) for name in files for line in enumerate(files[name], 1)
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_materialize_step_keeps_result_and_deletes_intermediate_tables(spark):
    intermediate_files = []

    def double_ids():
        numbers_df = materialize(spark.range(3), "numbers")
        intermediate_files.extend(numbers_df.inputFiles())
        return numbers_df.selectExpr("2 * id AS twice")

    assert_same_rows(materialize_step(spark, "doubled", double_ids), [(0,), (2,), (4,)])
    assert intermediate_files and not any(
        paths.exists(spark, path) for path in intermediate_files
    )


def test_shared_folder_falls_back_to_warehouse_dir_in_local_mode(monkeypatch):
    monkeypatch.delenv("FORUMLEX_SCRATCH", raising=False)
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "/tables"}, sparkContext=context
    )
    assert shared_folder(session) == "/tables"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_batch_table_writes_are_idempotent_and_atomic(spark, tmp_path):
    def open_table():
        return BatchTable(spark, str(tmp_path), SCHEMA)

    first_df, second_df = (
        spark.createDataFrame([("a", value)], SCHEMA) for value in (1, 2)
    )
    assert_same_rows(open_table().read(), [])
    open_table().write(1, first_df)
    open_table().write(1, second_df)
    first_df.write.parquet(str(tmp_path / "kind=change" / "batch=2"))
    assert_same_rows(open_table().read(), [("a", 1)])
    open_table().write(2, second_df)
    assert_same_rows(open_table().read(), [("a", 1), ("a", 2)])
    with pytest.raises(ValueError, match="older"):
        open_table().write(0, first_df)


@pytest.mark.parametrize("snapshot_every", [2, 16])
def test_count_table_sums_deltas_and_drops_zero_counts(spark, tmp_path, snapshot_every):
    batches = [[("a", 2), ("b", 1)], [("a", 3)], [("b", -1), ("c", 4)], [("c", 1)]]
    for batch_id, rows in enumerate(batches):
        table = CountTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every)
        table.write(batch_id, spark.createDataFrame(rows, SCHEMA))
    assert_same_rows(table.read(), [("a", 5), ("c", 5)])
    assert_same_rows(table.read(before=2), [("a", 5), ("b", 1)])
    assert_same_rows(
        table.read(only=spark.createDataFrame([("c",)], "key string")), [("c", 5)]
    )
    assert (tmp_path / "kind=snapshot").exists() == (snapshot_every == 2)


@pytest.mark.parametrize("snapshot_every", [2, 16])
def test_keyed_table_replaces_or_deletes_all_rows_by_key(
    spark, tmp_path, snapshot_every
):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), SCHEMA)

    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=snapshot_every
    )
    table.write(0, make_df(("a", 1), ("a", 2), ("b", 3), ("c", 4), ("d", 5)))
    table.write(1, make_df(("a", 6)))
    table.write(2, make_df(("c", 7)), clear=make_df(("b", 0), ("c", 0)))
    table.write(3, make_df(), clear=make_df(("d", 0)))
    assert_same_rows(table.read(), [("a", 6), ("c", 7)])
