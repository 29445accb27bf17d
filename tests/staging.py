"""Stages a table as several parquet files in file order, so a file stream sees several micro-batches."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def stage(
    source_dir: str, name: str, dest_dir: str, chunks: int, first: int = 0, last: int | None = None, order_by: str | None = None
) -> str:
    """Writes chunks ``first..last-1`` of table ``name`` into ``dest_dir/name.parquet/``.

    Rows are cut in file order, or in ``order_by`` order when given.
    """
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
    if order_by:
        table = table.sort_by(order_by)
    folder = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // chunks)
    for i in range(first, chunks if last is None else last):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return dest_dir
