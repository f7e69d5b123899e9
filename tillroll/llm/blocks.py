"""Partition a corpus into blocks of a few megabytes for multi-pass operators.

Only fingerprints and matches are shuffled between passes. They are keyed by block, and blocks are
stored in a bucketed table, so the text is not reshuffled. A block is a contiguous range of the
input rather than the rows for a key, so duplicates cannot skew its size. Each block also
pre-aggregates its results for frequent passages before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.arrays import lengths_to_offsets
from tillroll.llm.frames import Columns, make_table_builder
from tillroll.llm.texts import ROW_BYTES
from tillroll.sources.scratch import materialize_in_buckets

BLOCK_BYTES = 6 << 20

_BLOCKS_PER_TASK = 1 << 32


@dataclass(frozen=True)
class Blocks:
    """A corpus bucketed by block.

    ``rows`` has the columns ``block``, ``row`` (a unique ID), ``doc_id``, ``text``, ``n_bytes``
    and ``other`` (a struct of all input columns except ``text``).
    """

    rows: DataFrame
    input_columns: list[str]
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> Blocks:
        """Materialize documents in blocks of about ``block_bytes``, never splitting a document."""
        # Rename columns by position so that input names cannot collide with internal ones.
        renamed = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
        id_col, text_col = (
            f"c{docs.columns.index(name)}" for name in ("doc_id", "text")
        )
        rows = renamed.select(
            (F.spark_partition_id() * F.lit(_BLOCKS_PER_TASK)).alias("block"),
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).cast("long").alias("doc_id"),
            F.col(text_col).cast("string").alias("text"),
            F.coalesce(F.octet_length(text_col), F.lit(0))
            .cast("long")
            .alias("n_bytes"),
            F.struct(*(name for name in renamed.columns if name != text_col)).alias(
                "other"
            ),
        )

        def assign_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bytes_seen = 0
            for batch in batches:
                offsets = bytes_seen + lengths_to_offsets(
                    batch["n_bytes"].to_numpy() + ROW_BYTES
                )
                block_ids = batch["block"].to_numpy() + offsets[:-1] // block_bytes
                bytes_seen = offsets[-1]
                yield batch.set_column(0, batch.schema.field(0), pa.array(block_ids))

        bucketed = materialize_in_buckets(
            rows.mapInArrow(assign_blocks, rows.schema), "block", "zstd"
        )
        return cls(
            bucketed, docs.columns, bucketed.agg(F.sum("n_bytes")).first()[0] or 0
        )

    def map(self, func: Callable[[int, pa.Table], Columns], schema: str) -> DataFrame:
        """Apply ``func(block_id, documents)`` to each block and return the resulting rows."""
        build_table = make_table_builder(schema)

        def process_block(key, documents):
            return build_table(func(key[0].as_py(), documents.sort_by("row")))

        return (
            self.rows.drop("other").groupBy("block").applyInArrow(process_block, schema)
        )

    def join(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Like :meth:`map`, but pass the block's rows from ``messages`` as a third argument."""
        return _cogroup(
            self.rows.drop("other"), messages, func, StructType.fromDDL(schema)
        )

    def annotate(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Return the input plus the columns computed per block by ``func(documents, messages)``."""
        added_schema = StructType.fromDDL(schema)
        input_fields = [
            self.rows.schema[name]
            for name in ("other", "text")
            if name not in added_schema.names
        ]

        def annotate_block(
            _: int, documents: pa.Table, block_messages: pa.Table
        ) -> Columns:
            passthrough_cols = {
                field.name: documents[field.name] for field in input_fields
            }
            return passthrough_cols | func(documents, block_messages)

        annotated = _cogroup(
            self.rows,
            messages,
            annotate_block,
            StructType([*input_fields, *added_schema]),
        )
        original_cols = [
            F.col("text" if name == "text" else f"other.c{i}").alias(name)
            for i, name in enumerate(self.input_columns)
            if name == "text" or name.lower() not in added_schema.names
        ]
        return annotated.select(
            *original_cols, *(name for name in added_schema.names if name != "text")
        )


def _cogroup(
    rows: DataFrame,
    messages: DataFrame,
    func: Callable[[int, pa.Table, pa.Table], Columns],
    schema: StructType,
) -> DataFrame:
    build_table = make_table_builder(schema)

    def process_block(key, documents, block_messages):
        return build_table(
            func(key[0].as_py(), documents.sort_by("row"), block_messages)
        )

    return (
        rows.groupBy("block")
        .cogroup(messages.groupBy("block"))
        .applyInArrow(process_block, schema)
    )
