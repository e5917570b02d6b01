import os
import signal
import threading

import pytest

from gaugeway import Pacing, read_messages
from gaugeway.cli import JOBS, main, await_job_termination
from gaugeway.sources.outputs import readings_table
from gaugeway.streaming.ingestion import read_counters
from gaugeway.streaming.runner import StreamJob
from tests.support.tables import message, collect_sorted_tuples, values, write_table


@pytest.fixture
def log(tmp_path):
    return write_table(
        tmp_path, "broker_messages", [message(1, 0), message(2, 1, topic="lab/a")]
    )


@pytest.mark.parametrize("command", ["query", *JOBS])
def test_every_command_requires_path_arguments(command, capsys):
    with pytest.raises(SystemExit):
        main([command])
    assert "arguments are required" in capsys.readouterr().err


@pytest.mark.parametrize("command", [[], ["query"], ["relay"]])
def test_help_is_available(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*command, "--help"])
    assert "usage: gaugeway" in capsys.readouterr().out


def test_query_writes_result(spark, tmp_path, log):
    main(
        ["query", "filter_topic", f"--data={tmp_path}", f"--output={tmp_path}/result"],
        spark,
    )
    assert values(spark.read.parquet(f"{tmp_path}/result"), "seq") == [1]


def test_batch_job_reads_input_from_path(spark, tmp_path, log):
    main(
        [
            "archive",
            f"--messages={log}",
            f"--output={tmp_path}",
            "--topic-pattern=lab/+",
        ],
        spark,
    )
    assert values(readings_table(spark, str(tmp_path)).read(), "seq") == [2]


def test_streaming_job_applies_cli_options(spark, tmp_path, log):
    inputs = [
        f"--messages={log}",
        f"--ingestors={write_table(tmp_path, 'ingestors', [])}",
    ]
    outputs = [f"--output={tmp_path}", f"--checkpoint={tmp_path}/checkpoint"]
    main(
        ["ingest", *inputs, *outputs, "--topic-pattern=#", "--queue-capacity=1"], spark
    )
    assert collect_sorted_tuples(read_counters(spark, str(tmp_path))) == [(1, 1, 1)]


def test_sigint_stops_continuous_job(spark, tmp_path, log):
    stream_df = read_messages(spark, log, streaming=True)
    pacing = Pacing(interval="1 second")
    job = StreamJob(
        stream_df, lambda batch_df, batch: None, f"{tmp_path}/checkpoint", pacing
    )
    threading.Timer(2, os.kill, [os.getpid(), signal.SIGINT]).start()
    await_job_termination(job, deadline=30)
    assert not job.query.isActive
