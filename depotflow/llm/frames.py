"""Shared DataFrame utilities: row keys, materialization, and running NumPy on bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import count
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    YearMonthIntervalType,
)

from depotflow.folder import literal_path
from depotflow.llm.texts import TERM_PATTERN, split_batches
from depotflow.operators.joins import split_by_bloom_filter
from depotflow.operators.keyed import union_batches
from depotflow.session import new_scratch_path, ship_library

# These settings only reduce disk and memory usage; they do not affect results.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000k",
}

Columns = Sequence[pa.Array | np.ndarray | list]
Materializer = Callable[[DataFrame], DataFrame]


def digest(*columns: str) -> Column:
    """Hash the columns as strings with SHA-256, truncated to 128 bits. Null hashes differently from any string."""
    strings = [F.col(name).cast("string") for name in columns]
    lengths = [
        F.coalesce(F.octet_length(string), F.lit(-1)).cast("string")
        for string in strings
    ]
    return F.unhex(
        F.substring(F.sha2(F.concat_ws(":", *lengths, *strings), 256), 1, 32)
    )


def document_key() -> Column:
    """Return the document join key. Unlike ``doc_id``, it is never null and never shared by different texts."""
    return digest("doc_id", "text").alias("doc")


def to_utf8_bytes(column: str = "text") -> Column:
    return (
        F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary").alias(column)
    )


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_terms(column: str) -> Column:
    """Tokenize a text column the same way as ``dictionary_encode_terms``. Null yields an empty array."""
    return F.regexp_extract_all(
        ascii_lower(to_utf8_bytes(column).cast("string")), F.lit(TERM_PATTERN), 0
    )


def get_type_string(rows: DataFrame, expression: str) -> str:
    """Return the DDL type string of a column or SQL expression."""
    return rows.selectExpr(expression).dtypes[0][1]


def pack_row(rows: DataFrame, *exclude: str) -> Column:
    """Pack the input columns into a struct named ``row`` to avoid name collisions with intermediate columns."""
    names = [
        name.replace("`", "``") for name in rows.columns if name.lower() not in exclude
    ]
    return F.struct(*(f"`{name}`" for name in names)).alias("row")


def unpack_row(rows: DataFrame, template: DataFrame, *top_level: str) -> DataFrame:
    """Select the columns of ``template`` in order, reading them from the ``row`` struct unless in ``top_level``."""
    columns = (
        F.col(name) if name.lower() in top_level else rows["row"][name]
        for name in template.columns
    )
    return rows.select(*columns).toDF(*template.columns)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write rows to a new Parquet folder (default: shared scratch), free their shuffle files, and read them back."""
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark, "corpus")
    with ExitStack() as stack:
        for name, value in _MATERIALIZE_CONF.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        rows.write.option("parquet.block.size", 32 << 20).parquet(
            folder, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(literal_path(folder))


@contextmanager
def passing_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder in shared scratch space and delete it on exit."""
    folder = new_scratch_path(spark, "work")
    try:
        yield folder
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in a temporary folder, which is deleted on exit."""
    with passing_folder(spark) as folder:
        counter = count()
        yield lambda rows: materialize(rows, f"{folder}/{next(counter)}")


def _build_output_schemas(
    rows: DataFrame, passthrough: Sequence[str], schema: str
) -> tuple[StructType, pa.Schema]:
    spark_schema = StructType(
        [*(rows.schema[name] for name in passthrough), *StructType.fromDDL(schema)]
    ).toNullable()
    return spark_schema, to_arrow_schema(spark_schema)


def _to_arrow_compatible_type(data_type: DataType) -> DataType:
    """Recursively replace year-month intervals, which Spark cannot pass to Python, with strings."""
    match data_type:
        case YearMonthIntervalType():
            return StringType()
        case StructType():
            return StructType(
                [
                    StructField(field.name, _to_arrow_compatible_type(field.dataType))
                    for field in data_type
                ]
            )
        case ArrayType():
            return ArrayType(_to_arrow_compatible_type(data_type.elementType))
        case MapType():
            return MapType(
                _to_arrow_compatible_type(data_type.keyType),
                _to_arrow_compatible_type(data_type.valueType),
            )
    return data_type


def _cast_to_schema(rows: DataFrame, fields: StructType) -> DataFrame:
    for field in fields:
        rows = rows.withColumn(field.name, F.col(field.name).cast(field.dataType))
    return rows


def map_arrow_batches(
    rows: DataFrame,
    function: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column arrays: first ``passthrough``, then those of ``schema``."""
    ship_library(rows.sparkSession)
    passthrough_fields = [rows.schema[name] for name in passthrough]
    interval_fields = StructType(
        [
            field
            for field in passthrough_fields
            if "interval" in field.dataType.simpleString()
        ]
    ).toNullable()
    rows = _cast_to_schema(rows, _to_arrow_compatible_type(interval_fields))
    spark_schema, arrow_schema = _build_output_schemas(rows, passthrough, schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in function(batches)
        )

    return _cast_to_schema(
        rows.mapInArrow(map_partition, spark_schema), interval_fields
    )


def map_text_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Apply a function to batches whose ``text`` fits in the CPU cache. An oversized value gets its own batch."""
    return map_arrow_batches(
        rows,
        lambda batches: map(function, split_batches(batches, "text")),
        schema,
        passthrough,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply a function to each group. The caller must ensure that group sizes are bounded."""
    ship_library(rows.sparkSession)
    spark_schema, arrow_schema = _build_output_schemas(rows, (), schema)
    grouped = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *keys
    ).groupBy(*keys)
    return grouped.applyInArrow(
        lambda group: pa.table(list(function(group)), schema=arrow_schema), spark_schema
    )


def map_cogroups(
    sides: Sequence[DataFrame],
    keys: Sequence[str],
    function: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but cogroup several DataFrames and pass the function one table, possibly empty, per side."""
    side_columns = [side.columns for side in sides]

    def apply_to_cogroup(group: pa.Table) -> Columns:
        side_ids = group["side"].to_numpy()
        return function(
            *(
                group.select(names).filter(side_ids == side_id)
                for side_id, names in enumerate(side_columns)
            )
        )

    rows = union_batches(
        side.withColumn("side", F.lit(side_id)) for side_id, side in enumerate(sides)
    )
    return map_groups(rows, keys, apply_to_cogroup, schema)


def bloom_prefilter(rows: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose keys may be in ``lookup``. False positives are rare up to a million keys, then increase."""
    return split_by_bloom_filter(rows, lookup.select(*keys))[1]


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose document key is not in the ``doc`` column of ``excluded``."""
    keys = materialize(excluded.select("doc").distinct())
    return (
        docs.select(pack_row(docs), document_key())
        .join(keys, "doc", "left_anti")
        .select("row.*")
    )
