"""Row-level reshaping. These transformations never shuffle, so they also work on streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    Predicate pushdown inlines projected expressions into filters, so a filter that references ten parsed
    fields would parse ten times. The optimiser cannot inline the output of a generator.
    """
    return df.withColumn(output_col, explode(array(expr)))


def flatten(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with one `<struct_col>_<field>` column per field. A NULL struct gives NULL fields."""
    fields = df.schema[struct_col].dataType.fieldNames()
    return df.withColumns(
        {f"{struct_col}_{field}": col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def conform_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, then cast the schema's columns. Missing columns are NULL; extra ones are dropped."""
    quoted_cols = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *keep,
        *(
            f"cast({quoted_cols.get(field.name, 'null')} as {field.dataType.simpleString()}) as `{field.name}`"
            for field in schema
        ),
    )
