"""Tests that listings, reads and writes per micro-batch do not grow with a job's history."""

import inspect
from collections import Counter

import pyarrow.parquet as pq
import pytest

from gaugeway import Pacing, start_gateway, start_ingestion, start_relay
from gaugeway.sources.filesystem import FileSystem
from gaugeway.sources.versioned import ParquetTable
from gaugeway.streaming.metrics import start_status_counters
from gaugeway.streaming.sessions import start_subscriber_sessions
from tests.support.tables import append_file, at, message, request, write_table

NUM_BATCHES = 6
JOBS = [
    start_ingestion,
    start_gateway,
    start_relay,
    start_status_counters,
    start_subscriber_sessions,
]


@pytest.fixture
def work(monkeypatch):
    """Count the paths listed and the directories read."""
    counts = Counter()
    original_glob = FileSystem.glob
    original_read = ParquetTable.read_folders

    def counting_glob(fs, folder, pattern):
        paths = original_glob(fs, folder, pattern)
        counts["listed"] += len(paths)
        return paths

    def counting_read(table, folders):
        counts["read"] += len(folders)
        return original_read(table, folders)

    monkeypatch.setattr(FileSystem, "glob", counting_glob)
    monkeypatch.setattr(ParquetTable, "read_folders", counting_read)
    return counts


def add_traffic(base_dir, batch_index):
    """Append ten minutes of traffic with one subscriber session and one failed stream."""
    start = 600 * batch_index
    entity_id = batch_index << 16
    actions = [
        (entity_id, 1, at(start + 10), "register"),
        (entity_id, 1, at(start + 500), "pong"),
    ]
    append_file(base_dir / "actions", "subscriber_actions", actions)
    append_file(
        base_dir / "messages", "broker_messages", [message(batch_index, start + 20)]
    )
    append_file(
        base_dir / "requests", "gateway_requests", [request(batch_index, start + 20)]
    )
    malformed_request = batch_index, at(start + 30), 1, entity_id, 1, b"\x0a"
    append_file(base_dir / "wire_requests", "wire_requests", [malformed_request])


@pytest.mark.parametrize("start", JOBS)
def test_io_per_batch_stays_constant(spark, tmp_path, work, start):
    names = {"messages", "requests", "wire_requests", "actions", "output", "checkpoint"}
    paths = {name: f"{tmp_path}/{name}" for name in names}
    paths["ingestors"] = write_table(tmp_path, "ingestors", [(1, "i", 1, None)])
    parameters = inspect.signature(start).parameters
    job_kwargs = {name: path for name, path in paths.items() if name in parameters}
    io_counts, seen_files = [], set()
    for batch_index in range(NUM_BATCHES):
        add_traffic(tmp_path, batch_index)
        work.clear()
        start(spark, **job_kwargs, pacing=Pacing(more_to_come=True)).wait()
        new_files = set((tmp_path / "output").rglob("*.parquet")) - seen_files
        seen_files |= new_files
        io_counts.append(
            work + Counter(written=sum(pq.read_metadata(f).num_rows for f in new_files))
        )
    assert io_counts[-1]["written"]
    assert io_counts[-3] == io_counts[-2] == io_counts[-1]
