"""General-purpose DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from rowrelay.datasets import to_schema_ddl


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def enable_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Add an optimization barrier so that multiple plan branches can reuse the DataFrame's last shuffle.

    Spark reuses a shuffle only if it is identical in each branch, which per-branch predicate pushdown and column
    pruning would break. Neither optimization is pushed through a generator.
    """
    return df.selectExpr("inline(array(struct(*)))")


def ensure_parallelism(df: DataFrame, partition_key: Column) -> DataFrame:
    """Repartition a freshly read DataFrame across all cores if its input splits would use at most half of them.

    Worthwhile when processing a row costs much more than shuffling it. Larger inputs are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > cores
        else df.repartition(cores, partition_key)
    )


def without_codegen(name: str) -> Column:
    """Wrap a column in an identity expression that excludes its projection from whole-stage code generation.

    Use for wide projections that would otherwise become a single Java method too large for the JIT compiler. Spark
    generates code separately for a projection containing a lambda, and splits it into small methods.
    """
    return expr(f"transform(array({name}), same -> same)[0] AS {name}")


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: dict[str, str]
) -> DataFrame:
    """Create a local relation from config rows, so Catalyst knows its size and no Python worker is started."""
    values = {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(values), to_schema_ddl(schema))


def create_empty_df(spark: SparkSession, schema: dict[str, str]) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins and unions with it are optimized away."""
    null_columns = [
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    ]
    return spark.range(0).filter("false").selectExpr(*null_columns)
