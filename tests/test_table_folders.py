"""Stream jobs over tables that are stored as folders of several files."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventide.plans import event_jobs, record_jobs, sink_jobs, user_jobs
from tests.compare import spark_rows

START = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
START_MS = int(START.timestamp() * 1000)

JOBS = {
    "abandoned_carts": user_jobs.abandoned_carts,
    "active_users_now": user_jobs.active_users_now,
    "event_enrichment_stream": event_jobs.event_enrichment_stream,
    "event_exactly_once_insert": sink_jobs.event_exactly_once_insert,
    "raw_record_window_reports": record_jobs.raw_record_window_reports,
    "unexplained_profile_changes": event_jobs.unexplained_profile_changes,
    "window_join_stream": event_jobs.window_join_stream,
}


def _tables() -> dict[str, pa.Table]:
    """Two users who browse, change their profile and send topic records."""
    n = 40
    at = [START + dt.timedelta(minutes=16 * i) for i in range(n)]
    ms = [START_MS + 960_000 * i for i in range(n)]
    users = [i % 2 for i in range(n)]
    pages = [("home", "cart", "fire", "checkout", "product/1")[i % 5] for i in range(n)]
    return {
        "page_events": pa.table(
            {"event_id": range(n), "ts": ms, "user_id": users, "page": pages, "duration": [1.5] * n, "ingest_ts": at, "seq": range(n)}
        ),
        "profile_updates": pa.table(
            {
                "seq": range(0, n, 4),
                "ingest_ts": [t + dt.timedelta(seconds=1) for t in at[::4]],
                "user_id": [u + (i % 3 == 0) * 5 for i, u in enumerate(users[::4])],
                "name": [f"name {i}" for i in range(0, n, 4)],
                "region": ["north"] * (n // 4),
                "updated_ms": ms[::4],
            }
        ),
        "event_lines": pa.table(
            {
                "topic": ["page-log"] * n,
                "kafka_partition": pa.array([0] * n, pa.int32()),
                "kafka_offset": range(n),
                "kafka_ts": at,
                "value": [f"{i},{t},{u},{p},1.5" for i, (t, u, p) in enumerate(zip(ms, users, pages))],
            }
        ),
    }


@pytest.fixture(scope="module")
def stored(tmp_path_factory):
    """The same tables, each in one file and each in a folder of three files."""
    files, folders = tmp_path_factory.mktemp("files"), tmp_path_factory.mktemp("folders")
    for name, table in _tables().items():
        pq.write_table(table, files / f"{name}.parquet")
        (folders / f"{name}.parquet").mkdir()
        for part in range(3):
            piece = table.slice(part * 14, 14)
            pq.write_table(piece, folders / f"{name}.parquet" / f"part-{part}.parquet")
    return str(files), str(folders)


@pytest.mark.parametrize("job", JOBS)
def test_a_table_in_a_folder_gives_the_rows_of_one_in_a_file(spark, stored, job):
    from_files, from_folders = (spark_rows(JOBS[job](spark, root)) for root in stored)
    assert from_files and from_files == from_folders
