"""Small DataFrame helpers shared by all layers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.files import Location, get_input_file_sizes
from tallyhouse.functions.sql import literal, quoted

# In bytes of compressed JSON: the minimum that justifies a separate task, and the maximum worth shuffling per core.
_MIN_BYTES_PER_TASK = 256 << 10
_MAX_BYTES_PER_CORE = 32 << 20
_MAX_FILES_TO_REPARTITION = 32


def alias_exprs(**expressions: str) -> list[Column]:
    """Build columns from SQL expressions, using each keyword as the alias."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def union_all(dfs: Iterable[DataFrame], pad_with_nulls: bool = False) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=pad_with_nulls), dfs
    )


def create_literal_df(
    spark: SparkSession,
    rows: Iterable[Sequence[Any] | Mapping[str, Any]],
    schema: StructType | str,
) -> DataFrame:
    """Create a small DataFrame, such as settings or job counts, from SQL literals without starting Python workers."""
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    rows = [
        [row[field.name] for field in fields] if isinstance(row, Mapping) else row
        for row in rows
    ]
    values = ", ".join(
        f"({', '.join(map(literal, row))})" for row in rows or [[None] * len(fields)]
    )
    columns = ", ".join(
        f"CAST(col{position} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for position, field in enumerate(fields, start=1)
    )
    return spark.sql(
        f"SELECT {columns} FROM VALUES {values} WHERE {literal(bool(rows))}"
    )


def add_unique_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add unique, non-consecutive ids starting at 0, without a shuffle. The ids are stable only once written.

    Each partition gets its own id range, so a task retry cannot produce duplicates. Spark's native ranges are 2**33
    wide, so frequent writes with many tasks would exhaust the id space. They are used only as a fallback when the
    compact 2**24-wide ranges are insufficient.
    """
    partition = f"({id_col} DIV {2**33})"
    offset = f"({id_col} % {2**33})"
    id_expr = f"IF({partition} < {2**20} AND {offset} < {2**24}, {partition} * {2**24} + {offset}, {2**44} + {id_col})"
    return df.selectExpr("*", f"monotonically_increasing_id() AS {id_col}").withColumn(
        id_col, F.expr(id_expr)
    )


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet files with an explicit schema. Return an empty DataFrame if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_literal_df(spark, [], schema)
    )


def write_parquet(
    df: DataFrame,
    output_dir: Location,
    metrics: Mapping[str, str],
    *,
    keep: str = "true",
    columns: Sequence[str] = ("*",),
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> dict[str, Any]:
    """Write rows matching ``keep`` to a new directory, and aggregate ``metrics`` over all rows in the same pass.

    Metrics are observed in the job's final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    if metrics:
        df = df.observe(observation, *alias_exprs(**metrics))
    output_df = df.filter(keep).selectExpr(*columns, *partition_by)
    output_df.write.options(**(options or {})).partitionBy(*partition_by).parquet(
        output_dir.uri
    )
    return observation.get if metrics else {}


def repartition_small_input(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a small input with too few files to use all cores, ahead of expensive per-row work.

    Larger inputs are returned unchanged, so raw payloads are never shuffled in bulk.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = get_input_file_sizes(
        df, most_files=min(num_cores - 1, _MAX_FILES_TO_REPARTITION)
    )
    if not file_sizes or sum(file_sizes) > num_cores * _MAX_BYTES_PER_CORE:
        return df
    num_partitions = min(num_cores, sum(file_sizes) // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions, unique_column)
        if num_partitions > len(file_sizes)
        else df
    )
