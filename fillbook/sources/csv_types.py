"""Cast CSV fields to their declared types and report validation errors.

Invalid data never raises an exception here. Errors are returned as values, so the caller can decide
whether to reject the record, the file or the whole delivery.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    flatten,
    inline_outer,
    isnull,
    length,
    lit,
    rtrim,
    sort_array,
    struct,
    substring,
    when,
)

from fillbook.operators.frames import union_all
from fillbook.operators.joins import lookup
from fillbook.schemas import TIMESTAMP_TYPE, Entity, Field
from fillbook.sources.csv_files import CsvScan

_NUMBER_PATTERN = r"\A *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,2})? *\z"
_TIMESTAMP_PATTERN = r"\A *(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})? *\z"


def cast_and_validate(scan: CsvScan, entity: Entity) -> DataFrame:
    """Cast the scanned records to the entity's schema and add a ``faults`` column, null for valid records.

    For invalid records, ``faults`` has one entry per column with ``column_name``, ``field_value`` and
    ``fault`` ('too_long', 'bad_number', 'overflow', 'bad_time' or null). Extra decimal places are
    rounded, and trailing spaces beyond a length limit are truncated.
    """
    raw_df = scan.bind(entity.columns)
    cast_exprs, output_exprs = _build_cast_projections(entity)
    passthrough_columns = [
        name for name in raw_df.columns if name not in entity.columns
    ]
    return raw_df.select("*", *cast_exprs).select(*passthrough_columns, *output_exprs)


def list_validation_errors(scan: CsvScan, entity: Entity) -> DataFrame:
    """Return one row per invalid field and per file-level error (unknown column or malformed quoting)."""
    source_columns = scan.headers.drop("names", "broken").columns
    field_errors = (
        cast_and_validate(scan, entity)
        .select(*source_columns, inline_outer("faults"))
        .dropna(subset=["fault"])
    )
    return union_all([field_errors, scan.file_faults(entity.columns)])


def split_records(scan: CsvScan, entity: Entity) -> tuple[DataFrame, DataFrame]:
    """Split the scan into typed valid records and rejected records with their ``faults``.

    A file-level error rejects every record in that file.
    """
    header_error = _error_struct(
        col("column_name"), col("fault"), lit(None).cast("string")
    )
    errors_by_file = scan.file_faults(entity.columns).groupBy(scan.file_key)
    invalid_files = errors_by_file.agg(
        sort_array(collect_list(header_error)).alias("header_faults")
    )
    validated = lookup(cast_and_validate(scan, entity), invalid_files, scan.file_key)
    is_valid = isnull("faults") & isnull("header_faults")
    errors = flatten(array_compact(array("header_faults", "faults")))
    rejected = validated.filter(~is_valid).withColumn(
        "faults", F.filter(errors, lambda error: error["fault"].isNotNull())
    )
    return validated.filter(is_valid).drop("faults", "header_faults"), rejected.drop(
        "header_faults", *entity.columns
    )


@cache
def _build_cast_projections(entity: Entity) -> tuple[list[Column], list[Column]]:
    """Build two projections: one casts each field once, and the other selects the typed values and errors."""
    cast_exprs = [
        _try_cast_field(field).alias(f"_typed_{field.name}") for field in entity.fields
    ]
    error_exprs = {
        field.name: _field_error_expr(field, col(f"_typed_{field.name}"))
        for field in entity.fields
    }
    error_structs = array(
        *(
            _error_struct(lit(name), error, col(name))
            for name, error in error_exprs.items()
        )
    )
    typed_columns = [col(f"_typed_{name}").alias(name) for name in entity.columns]
    return cast_exprs, [
        *typed_columns,
        when(coalesce(*error_exprs.values()).isNotNull(), error_structs).alias(
            "faults"
        ),
    ]


def _try_cast_field(field: Field) -> Column:
    text = col(field.name)
    if field.type == "string":
        return (
            text if field.max_length is None else substring(text, 1, field.max_length)
        )
    return when(
        text.rlike(
            _TIMESTAMP_PATTERN if field.type == TIMESTAMP_TYPE else _NUMBER_PATTERN
        ),
        text.try_cast(field.type),
    )


def _field_error_expr(field: Field, typed_value: Column) -> Column:
    text = col(field.name)
    cast_failed = text.isNotNull() & typed_value.isNull()
    if field.type == TIMESTAMP_TYPE:
        return when(cast_failed, "bad_time")
    if field.type != "string":
        return when(
            cast_failed,
            when(text.rlike(_NUMBER_PATTERN), "overflow").otherwise("bad_number"),
        )
    if field.max_length is not None:
        return when(length(rtrim(text)) > field.max_length, "too_long")
    return lit(None).cast("string")


def _error_struct(
    column_name: Column, error_code: Column, field_value: Column
) -> Column:
    return struct(
        column_name.alias("column_name"),
        error_code.alias("fault"),
        field_value.alias("field_value"),
    )
