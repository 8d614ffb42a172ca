"""Running numpy and Python work over whole texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Text that a task works on at a time, in bytes; one longer text is worked on alone.
BATCH_BYTES = 6 << 20


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, cut wherever their texts add up to another ``BATCH_BYTES``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // BATCH_BYTES
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(cuts.tolist(), [*cuts[1:].tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def text_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Just ``doc_id`` and ``text``, whatever else the documents carry."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def with_text_results(
    df: DataFrame, fields: str, compute: Callable[[list[bytes | None]], list[list]], keep_text: bool = False
) -> DataFrame:
    """Add columns that ``compute`` derives from the whole UTF-8 texts of ``df.text``.

    ``compute`` takes some texts at a time (None for null) and returns
    one list per field of ``fields`` (a DDL string). The text itself goes no
    further than this step unless ``keep_text``.
    """
    added = StructType.fromDDL(fields)
    kept = [f for f in df.schema.fields if keep_text or f.name != "text"]
    schema = StructType([*kept, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        for batch in small_batches(batches):
            results = compute(batch.column("text").cast(pa.binary()).to_pylist())
            columns = [batch.column(f.name) for f in kept]
            columns += [pa.array(v, target.field(f.name).type) for v, f in zip(results, added.fields, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    return df.mapInArrow(run, schema)


def utf8_bytes(text: str = "text") -> Column:
    """Length of a text in UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
