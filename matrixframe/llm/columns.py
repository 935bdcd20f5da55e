"""Column expressions shared by the corpus operators. All use only built-in Spark functions."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sentinel that replaces null ids when ordering documents, so they sort last.
MAX_ID = (1 << 63) - 1


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with the empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text on whitespace into an array of words."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]


def row_key(*extra_cols: Column | str) -> Column:
    """Build a compact, non-null document key that sorts by id. A content hash distinguishes rows with the same id."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(MAX_ID))
    return struct(
        doc_id.alias("id"),
        xxhash64(null_to_empty("text"), *extra_cols).alias("content"),
    )


def pack_other_columns(docs: DataFrame, text_col: str = "text") -> Column:
    """Pack all columns except the text into the struct ``others``, to avoid name collisions with operator columns."""
    other_cols = [
        col("`{}`".format(name.replace("`", "``")))
        for name in docs.columns
        if name.lower() != text_col
    ]
    return struct(*other_cols or [lit(0)]).alias("others")


def unpack_with_results(
    df: DataFrame, input_cols: Sequence[str], *result_cols: str
) -> DataFrame:
    """Restore ``input_cols`` from ``others``. Result columns overwrite those of the same name or are appended."""
    restored_cols = [
        name.lower() if name.lower() in result_cols else col("others")[name].alias(name)
        for name in input_cols
    ]
    return df.select(
        *restored_cols,
        *(name for name in result_cols if name not in map(str.lower, input_cols)),
    )


def extend_schema(df: DataFrame, extra_fields_ddl: str) -> StructType:
    """Return the schema of ``df`` with the fields of a DDL string appended."""
    return StructType([*df.schema, *StructType.fromDDL(extra_fields_ddl)])


def create_literal_table(
    spark: SparkSession, schema: str, records: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan as a literal, so it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, record, strict=True)) for record in records]
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(records_json), ArrayType(struct_type)))
    )


def require_positive(**parameters: float) -> None:
    """Raise ValueError if any parameter is not positive."""
    for name, value in parameters.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, not {value}")
