"""Test helpers for feeding streams incrementally and simulating crashes."""

from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sunledger.sources.files import FileSystem
from sunledger.sources.schemas import MESSAGES_SCHEMA
from tests.support import parse_utc, write_parquet


def delete_last_commits(folder: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash just after a batch was written.

    Spark replays that batch on restart.
    """
    for commit_log in folder.rglob("checkpoint/commits"):
        last_batch_id = max(
            int(path.name) for path in commit_log.iterdir() if path.name.isdigit()
        )
        (commit_log / str(last_batch_id)).unlink()
        (commit_log / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_crash_recovery(
    table: pa.Table, source_dir: Path, work_dir: Path, run: Callable[[], None]
) -> None:
    """Run on a third of the rows, simulate a crash, add the rest as two files, and run again."""
    source_dir.mkdir(parents=True)
    thirds = [table.take(list(range(start, table.num_rows, 3))) for start in range(3)]
    pq.write_table(thirds[0], source_dir / "0.parquet")
    run()
    delete_last_commits(work_dir)
    pq.write_table(thirds[1], source_dir / "1.parquet")
    pq.write_table(thirds[2], source_dir / "2.parquet")
    run()


def spy_on_listings(monkeypatch) -> list[str]:
    """Patch ``FileSystem.names_in`` and return a list that records each directory it lists."""
    listed_dirs = []
    original_names_in = FileSystem.names_in

    def names_in_spy(fs: FileSystem, folder: str) -> list[str]:
        listed_dirs.append(folder)
        return original_names_in(fs, folder)

    monkeypatch.setattr(FileSystem, "names_in", names_in_spy)
    return listed_dirs


def make_message(
    event_time: str, uv, city: str = "Alpha", arrived: datetime | None = None
) -> tuple:
    """Build a message without a partition or offset. Arrival time defaults to the event time."""
    return (
        arrived or parse_utc(event_time),
        f"{event_time}Z".encode(),
        f"{uv} None 9 {city}".encode(),
    )


def send(topic: Path, messages: Sequence[tuple]) -> None:
    """Write the messages to a topic directory as one new Parquet file."""
    file_index = len(list(topic.glob("*.parquet")))
    rows = [(file_index, offset, *message) for offset, message in enumerate(messages)]
    write_parquet(topic / f"{file_index}.parquet", rows, MESSAGES_SCHEMA)
