"""Stage table rows as separate files of a directory stream, one file per micro-batch."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq


def stage_files(directory: str, tables: list[pa.Table], start_index: int = 0) -> list[str]:
    """Write each table as its own Parquet file, with rising modification times."""
    os.makedirs(directory, exist_ok=True)
    paths = []
    for i, t in enumerate(tables, start=start_index):
        p = os.path.join(directory, f"batch-{i:04d}.parquet")
        pq.write_table(t, p)
        os.utime(p, (1_000_000 + i * 10, 1_000_000 + i * 10))
        paths.append(p)
    return paths


def split_table(path: str, parts: int, order_by: str) -> list[pa.Table]:
    """Read a Parquet table, sort it by ``order_by`` and cut it into ``parts`` consecutive slices."""
    t = pq.read_table(path).sort_by(order_by)
    n = t.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    return [t.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
