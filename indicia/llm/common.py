"""What the operators of this package share: written intermediate tables, schemas and grouped streaming."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from indicia.session import work_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the session's shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs the tasks that it ran, not
    the steps before the table, and later readers load only their columns.
    """
    path = work_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def renamed(df: DataFrame, **columns: str) -> DataFrame:
    """The named columns alone, under the operator's own names, so that no other column can clash."""
    return df.select(*(df[old].alias(new) for new, old in columns.items()))


def schema_of(df: DataFrame, kept: list[str], added: str) -> T.StructType:
    """The kept columns' fields (all nullable), followed by those of a DDL text."""
    own = [T.StructField(c, df.schema[c].dataType) for c in kept]
    return T.StructType(own + T._parse_datatype_string(added).fields)


def tokenizer_file(folder: str | None, name: str) -> bytes:
    """A vocabulary file's content, read on the driver and sent along with the tasks (a megabyte or so).

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The batch's texts, null read as empty."""
    return ["" if t is None else t for t in batch.column(column).to_pylist()]


def map_groups(df: DataFrame, keys: list[str], order: list[str], f: Callable[[pd.DataFrame], pd.DataFrame],
               schema: T.StructType | str, partitions: int | None = None) -> DataFrame:
    """Apply ``f`` to every group of equal ``keys``, rows in ``order``.

    Groups are dealt out by key, sorted (on disk, if need be) and read as a
    stream, so a task holds one group at a time however many it is given, and
    thousands of tiny groups share one Arrow batch. Callers bound the groups.
    """
    dealt = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[pd.DataFrame] = []
        done: list[pd.DataFrame] = []
        rows = 0
        for batch in batches:
            if batch.empty:
                continue
            new = (batch[keys] != batch[keys].shift()).any(axis=1).to_numpy()
            new[0] = not pending or bool((batch[keys].iloc[0] != pending[-1][keys].iloc[-1]).any())
            starts = [0, *(i for i in new.nonzero()[0] if i), len(batch)]
            for a, b in zip(starts, starts[1:]):
                if new[a] and pending:
                    done.append(f(pd.concat(pending, ignore_index=True)))
                    rows += len(done[-1])
                    pending = []
                pending.append(batch.iloc[a:b])
            if rows > 20_000:
                yield pd.concat(done, ignore_index=True)
                done, rows = [], 0
        if pending:
            done.append(f(pd.concat(pending, ignore_index=True)))
        if done:
            yield pd.concat(done, ignore_index=True)

    return dealt.sortWithinPartitions(*keys, *order).mapInPandas(run, schema)
