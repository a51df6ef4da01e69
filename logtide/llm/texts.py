"""Running a function over the texts of a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Texts handed over at once; bounds what a task holds besides one Arrow batch.
TEXTS_AT_ONCE = 500


def map_texts(
    df: DataFrame, key: str, text: str, fields: list[StructField],
    make: Callable[[], Callable[[list[str]], Iterable[list]]],
) -> DataFrame:
    """One row per input row: the key column and the ``fields`` computed from the text.

    ``make`` runs once per task and returns a function from a list of texts
    to one list of values per field. A null text arrives as the empty text.
    Other columns of ``df`` are not read, so their names cannot clash. If the key
    is a struct that holds the text, ``text`` can be ``key.field``; the text is then
    handed over once, not twice.
    """
    inside = text.removeprefix(f"{key}.") if text.startswith(f"{key}.") else None
    schema = StructType([df.schema[key], *fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                said = part.column(1) if inside is None else part.column(0).field(inside)
                columns = compute([t or "" for t in said.to_pylist()])
                arrays = [pa.array(c, type=f.type) for c, f in zip(columns, list(arrow)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(arrow.field(0).type), *arrays], schema=arrow)

    return df.select(key, *([text] if inside is None else [])).mapInArrow(run, schema)


def id_remainder(key: str, n: int) -> Column:
    """Remainder of the CRC-32 of a key's text, for a repeatable split of the rows."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % n
