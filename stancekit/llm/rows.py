"""Row-wise text operators: new columns computed from a text column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType


def add_columns(df: DataFrame, text: str, fields: str, compute: Callable[..., list[pa.Array]], uses: Sequence[str] = ()) -> DataFrame:
    """``df`` with the columns ``fields`` (DDL) that ``compute`` makes of a batch of texts.

    ``compute`` also gets the columns ``uses`` as Python lists, or None for
    one that ``df`` lacks; these are used up and not returned. Other columns
    pass through as Arrow data, unchanged. A column that has the name of a new
    one is replaced by it.
    """
    added = StructType.fromDDL(fields)
    gone = {f.name.lower() for f in added} | {u.lower() for u in uses}
    lower = [c.lower() for c in df.columns]
    keep = [i for i, c in enumerate(lower) if c not in gone]
    at, more = lower.index(text.lower()), [lower.index(u.lower()) if u.lower() in lower else None for u in uses]
    fields = [df.schema[i] for i in keep] + list(added)
    # Plain names on the way: Spark can't hand a column called "a.b" to Python.
    schema = StructType([StructField(f"_{i}", f.dataType, True) for i, f in enumerate(fields)])
    names = schema.names

    def run(batches):
        for batch in batches:
            columns = [batch.column(i) for i in keep]
            extra = [None if i is None else batch.column(i).to_pylist() for i in more]
            yield pa.RecordBatch.from_arrays(columns + compute(batch.column(at), *extra), names=names)

    return df.toDF(*(f"_{i}" for i in range(len(lower)))).mapInArrow(run, schema).toDF(*(f.name for f in fields))
