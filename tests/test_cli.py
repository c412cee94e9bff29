"""Tests that the CLI validates its options and passes them to the jobs."""

from __future__ import annotations

import pytest

from milepost.cli import main
from tests.compare import collect_rows
from tests.tables import after_noon, record, write_table


def test_list_includes_jobs_and_excludes_helpers(capsys):
    assert main(["list"]) == 0
    names = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert {
        "ingest",
        "ingest_all_topics",
        "publish_journey_messages",
        "trip_summary",
    } <= names
    assert not {"land_topics", "read_ticks_and_responses"} & names


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["no_such_job"], "there is no job"),
        (["trip_summary", "--train-before", "2024-03-01"], "takes no --train-before"),
        (["trip_summary", "--trigger", "1 second"], "takes no --trigger"),
        (["arrival_cut_stream", "--destination", "52"], "invalid corner"),
    ],
)
def test_rejects_invalid_arguments_before_running(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
    assert complaint in capsys.readouterr().err


def test_look_only_returns_committed_result_without_reading_new_input(spark, tmp_path):
    command = [
        "run",
        "trip_sessions_stream",
        f"--data={tmp_path}",
        f"--lake={tmp_path / 'lake'}",
    ]
    write_table(tmp_path, "gps_records", [record("a", 0), record("b", 600)])
    with pytest.raises(FileNotFoundError):
        main([*command, "--look-only"])
    main(command)
    write_table(tmp_path, "gps_records", [record("c", 700)])
    main([*command, "--look-only", f"--output={tmp_path / 'result'}"])
    assert [
        row["readings"]
        for row in collect_rows(spark.read.parquet(str(tmp_path / "result")))
    ] == [2]


def test_streaming_job_uses_given_lake_and_writes_output(spark, tmp_path):
    for seconds in (0, 100):
        write_table(tmp_path, "traffic_records", [record(f"r{seconds}", seconds)])
    lake = tmp_path / "lake"
    output = tmp_path / "result"
    options = {
        "data": tmp_path,
        "lake": lake,
        "batch-limit": 1,
        "start": after_noon(50),
        "end": after_noon(150),
        "output": output,
    }

    assert (
        main(
            [
                "run",
                "lake_read_back",
                *(f"--{name}={value}" for name, value in options.items()),
            ]
        )
        == 0
    )
    assert [
        row["record_id"] for row in collect_rows(spark.read.parquet(str(output)))
    ] == ["r100"]
    assert len(list((lake / "progress").glob("traffic_records-*.json"))) == 2
