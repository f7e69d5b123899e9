"""Helpers for applying vectorised functions to DataFrames of documents."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.texts import text_slices

Columns = dict[str, object]

_SAMPLE_HASH_RANGE = 1 << 40


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object from this package with its class, which a plain broadcast omits."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def make_table_builder(schema: str | StructType) -> Callable[[Columns], pa.Table]:
    """Return a function that converts named arrays to an Arrow table with exactly this schema."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return lambda columns: pa.table(
        {name: columns[name] for name in arrow_schema.names}
    ).cast(arrow_schema)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about one megabyte of ``text`` each."""
    return (batch[rows] for batch in batches for rows in text_slices(batch["text"]))


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch slice and return its output rows. Requires a ``text`` column."""
    build_table = make_table_builder(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield from build_table(func(batch)).to_batches()

    return df.mapInArrow(map_batches, schema)


def map_text_column(
    func: Callable[..., pa.Array], return_type: str, *extra_cols: Column
) -> Column:
    """Compute a column by applying ``func`` to slices of ``text`` and ``extra_cols``.

    All other columns stay in the JVM.
    """

    def apply(*columns):
        slices = text_slices(columns[0])
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )

    # Spark would inline a deterministic UDF into every filter on its result and evaluate it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(
        F.col("text").cast("string"), *extra_cols
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns of the same name."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    return "_" * (1 + max(map(len, df.columns)))


def bounded_sample(df: DataFrame, size: int, *key: Column | str) -> DataFrame:
    """Return a deterministic uniform sample of up to ``size`` rows with the lowest key hashes.

    Rows are prefiltered by a hash threshold so that tasks do not each emit ``size`` rows.
    """
    key_hash = F.pmod(F.xxhash64(*key), F.lit(_SAMPLE_HASH_RANGE))
    fraction = (size + 6 * size**0.5 + 10) / max(df.count(), 1)
    return (
        df.where(key_hash < fraction * _SAMPLE_HASH_RANGE).orderBy(key_hash).limit(size)
    )
