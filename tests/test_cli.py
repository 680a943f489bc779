from types import SimpleNamespace

import pytest

from rackledger import cli, session
from rackledger.sinks.exports import JsonExport
from rackledger.sinks.tables import SeriesTable, SnapshotTable
from tests.builders import at, frame, host, record, make_site_file
from tests.support import rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def parse_cli_args(command_line):
    return cli.build_parser().parse_args(command_line.split())


@pytest.mark.parametrize(
    "line",
    [
        "vm_collection_load --landing a",
        "pdu_load_ranking --landing a --as-of now --lookback soon",
        "pdu_load_ranking --landing a",
    ],
)
def test_rejects_missing_or_invalid_arguments(line):
    with pytest.raises(SystemExit):
        parse_cli_args(line)


def test_load_command_writes_tables_and_result(spark, land, warehouse, tmp_path):
    landing = land(landed_files=[make_site_file("batch", [record("reading", "r")])])
    output = str(tmp_path / "result")
    path_args = [
        "--landing",
        landing,
        "--warehouse",
        warehouse.root,
        "--output",
        output,
    ]
    cli.main(["collector_batch_load", *path_args, "--routes", "reading=series"])
    assert rows(spark.read.parquet(warehouse.path("reading")), "record_id") == [("r",)]
    assert rows(spark.read.parquet(output), "data_type") == [("reading",)]


def test_report_command_prints_result(land, capsys):
    cli.main(
        [
            "host_capacity_status",
            "--landing",
            land(host_polls=[host("host-1", cpu_used=95_000)]),
        ]
    )
    assert "CRITICAL" in capsys.readouterr().out


def test_sql_joins_stored_tables_with_reports(spark, land, warehouse, tmp_path):
    notes = SeriesTable(
        "notes", ["host_moid"], "time", arrival=["time"], file_format="json"
    )
    for minute, text in [(5, "arrived later"), (0, "arrived first")]:
        batch_df = frame(
            spark,
            "host_moid string, time timestamp, text string",
            [("host-1", at(minute), text)],
        )
        warehouse.load(
            {
                notes: batch_df,
                SnapshotTable("watched"): batch_df.select("host_moid"),
                JsonExport("text"): batch_df,
            }
        )
    sql = "SELECT text, cpu_status FROM notes NATURAL JOIN Watched NATURAL JOIN host_capacity_status"
    landing = land(host_polls=[host("host-1"), host("host-2")])
    output = str(tmp_path / "result")
    cli.main(
        [
            "sql",
            sql,
            "--landing",
            landing,
            "--warehouse",
            warehouse.root,
            "--output",
            output,
        ]
    )
    assert rows(spark.read.parquet(output)) == [("arrived first", "OK")]


def test_only_expired_partitions_and_superseded_versions_are_disposable(
    spark, warehouse, capsys
):
    df = frame(spark, "time timestamp", [(at(days=-1),), (at(0),)])
    history = SeriesTable("history", ["time"], "time")
    for _ in range(3):
        warehouse.load(
            {history: df, SnapshotTable("state"): df, JsonExport("export"): df}
        )
    history.keep_from(warehouse, at(60))
    cli.main(["disposable_folders", "--warehouse", warehouse.root])
    expected = ["history/collection_date=2025-06-30", "state/v00000001"]
    assert capsys.readouterr().out.splitlines() == [
        warehouse.path(folder) for folder in expected
    ]


def fake_session(master, checkpoint_dir):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        session.get_scratch_root(fake_session("yarn", "hdfs:///scratch/"))
        == "hdfs:///scratch"
    )
    assert session.get_scratch_root(fake_session("local[2]", None))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            session.get_scratch_root(fake_session(master, None))
