"""Helpers to feed a table to a stream as several files, with restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq


def split_files(pdf: pd.DataFrame, parts: int, order: list[str], repeat_every: int = 0) -> list[pd.DataFrame]:
    """Split rows in ``order`` into ``parts`` chunks; optionally resend a few earlier rows."""
    pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
    bounds = [round(i * len(pdf) / parts) for i in range(parts + 1)]
    chunks = [pdf.iloc[bounds[i]:bounds[i + 1]] for i in range(parts)]
    if repeat_every:
        for i in range(1, parts):
            prev = chunks[i - 1]
            chunks[i] = pd.concat([prev.iloc[::repeat_every].tail(3), chunks[i]])
    return chunks


class FeedDir:
    """A folder that receives Parquet files one by one, in a fixed order."""

    def __init__(self, schema: pa.Schema):
        self.path = tempfile.mkdtemp(prefix="marketlane-feed-")
        self.schema = schema
        self.count = 0

    def add(self, pdf: pd.DataFrame) -> None:
        table = pa.Table.from_pandas(pdf, schema=self.schema, preserve_index=False)
        name = os.path.join(self.path, f"part-{self.count:05d}.parquet")
        pq.write_table(table, name)
        stamp = 1_700_000_000 + self.count * 10
        os.utime(name, (stamp, stamp))
        self.count += 1


def arrow_schema(path: str) -> pa.Schema:
    return pq.read_schema(path)


def fresh_dir(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix)


__all__ = ["split_files", "FeedDir", "arrow_schema", "fresh_dir", "shutil"]
