"""Helpers that land a table as several files, as a stream source would see them."""

import os

import pyarrow.parquet as pq


def land_in_chunks(src_dir: str, table: str, dest: str, chunks: int, start: int = 0,
                   stop: int | None = None, order_by: str | None = None) -> int:
    """Write row ranges of `table` as files `<table>-<i>.parquet`; returns rows written."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    if order_by:
        data = data.sort_by(order_by)
    n = data.num_rows
    size = -(-n // chunks)
    written = 0
    for i in range(start, chunks if stop is None else stop):
        part = data.slice(i * size, size)
        pq.write_table(part, os.path.join(dest, f"{table}-{i:03d}.parquet"))
        written += part.num_rows
    return written
