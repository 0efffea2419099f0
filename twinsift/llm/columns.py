"""Helpers for adding columns to a DataFrame, regardless of its existing column names."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from twinsift.llm.texts import iter_slices

BatchFunction = Callable[[pa.Array], dict]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``df``, ignoring their case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: list[str]
) -> DataFrame:
    """Add struct fields as top-level columns. The struct is evaluated once, regardless of downstream filters."""
    temp_col = unique_column_name(df, "new_fields")
    fields = {field: F.col(temp_col)[field] for field in field_names}
    return (
        df.withColumn(temp_col, F.explode(F.array(struct_col)))
        .withColumns(fields)
        .drop(temp_col)
    )


def with_batch_columns(
    df: DataFrame,
    column: Column | str,
    schema: str,
    make_batch_fn: Callable[[], BatchFunction],
) -> DataFrame:
    """Add the columns in ``schema`` by applying an Arrow UDF to one string or binary column.

    ``make_batch_fn`` is called once per task. The function it returns receives null-free slices of about 1 MB
    and returns one array per output column.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for values in iter_slices(batch):
                result = batch_fn(values)
                yield pa.StructArray.from_arrays(
                    [pa.array(result[f.name], f.type) for f in fields], fields=fields
                )

    return with_struct_fields(df, process_batches(column), return_type.names)


def document_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Keys sort by ``doc_id``, nulls last.

    All fields are nullable to match the stored schema. Otherwise a join against stored keys would need a cast and
    an extra shuffle.
    """
    text_hash = F.when(F.isnotnull("text"), F.xxhash64("text"))
    return F.struct(
        F.when(F.isnull("doc_id"), True).alias("unnamed"),
        "doc_id",
        text_hash.alias("text_hash"),
    )
