"""Lossless casting of input values to their declared types.

A value is valid if it is empty or the target type represents it exactly: '3.0' casts to the integer 3, but
'2.5' is not an integer and '10.005' exceeds two decimal places. Invalid values become null and are
recorded in the row's cast errors column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DateType, DecimalType, LongType, StructType

from walletlens.errors import InputError
from walletlens.functions.sql import as_select_exprs, quote_identifier, text_literal

CAST_ERRORS_COLUMN = "unfit_cells"

_NUMBER_PATTERN = r"\A\s*+[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d{1,4}))?\s*+\z"
_DATE_PATTERN = r"\A\s*+\d{4}-\d\d?-\d\d?(?:[ T]00:00(?::00(?:\.0+)?)?)?\s*+\z"
_INTEGRAL_DECIMAL_TYPE = DecimalType(19, 0)


def cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast to the schema, fill missing columns with null and add ``unfit_cells`` ('column=text,...' or null)."""
    source_fields = {field.name.lower(): field for field in raw_df.schema}
    column_exprs, raw_exprs = {}, {}
    for field in schema:
        source_field = source_fields.get(field.name)
        if source_field is None:
            column_exprs[field.name] = f"CAST(NULL AS {field.dataType.simpleString()})"
        elif source_field.dataType == field.dataType:
            column_exprs[field.name] = quote_identifier(source_field.name)
        else:
            raw_exprs[f"_{field.name}"] = (
                f"nullif(string({quote_identifier(source_field.name)}), '')"
            )
            column_exprs[field.name] = lossless_cast_sql(
                raw_exprs[f"_{field.name}"], field.dataType
            )

    error_exprs = (
        f"if({name[1:]} IS NULL, {text_literal(name[1:] + '=')} || {name}, NULL)"
        for name in raw_exprs
    )
    cast_errors_expr = (
        f"nullif(concat_ws(',', {', '.join(error_exprs)}), '')"
        if raw_exprs
        else "string(NULL)"
    )
    return raw_df.selectExpr(*as_select_exprs(column_exprs | raw_exprs)).selectExpr(
        *column_exprs, f"{cast_errors_expr} AS {CAST_ERRORS_COLUMN}"
    )


def filter_well_formed_rows(typed: DataFrame) -> DataFrame:
    return typed.filter(f"{CAST_ERRORS_COLUMN} IS NULL").drop(CAST_ERRORS_COLUMN)


def filter_malformed_rows(typed: DataFrame) -> DataFrame:
    return typed.filter(f"{CAST_ERRORS_COLUMN} IS NOT NULL")


def require_no_cast_errors(typed: DataFrame, description: str) -> DataFrame:
    """Raise ``InputError`` with the column name and raw value if a cast failed; otherwise drop the errors column."""
    if malformed_row := filter_malformed_rows(typed).select(CAST_ERRORS_COLUMN).first():
        raise InputError(
            f"{description} holds a value that does not fit its column: {malformed_row[0]}"
        )
    return typed.drop(CAST_ERRORS_COLUMN)


def lossless_cast_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that casts a string expression, yielding null if lossy. Doubles round to the nearest value."""
    if isinstance(data_type, LongType):
        simple_case = f"try_cast(substring_index({expr}, '.', 1) AS bigint)"
        general_case = (
            f"try_cast({lossless_cast_sql(expr, _INTEGRAL_DECIMAL_TYPE)} AS bigint)"
        )
        return (
            rf"if({expr} RLIKE r'\A-?\d++(?:\.0*+)?\z', {simple_case}, {general_case})"
        )
    cast_expr = f"try_cast({expr} AS {data_type.simpleString()})"
    if isinstance(data_type, DecimalType):
        integer_part, fractional_part, exponent = (
            f"regexp_extract({expr}, r'{_NUMBER_PATTERN}', {group})"
            for group in (1, 2, 3)
        )
        significant_digits = (
            f"trim(TRAILING '0' FROM {integer_part} || {fractional_part})"
        )
        required_scale = f"length({significant_digits}) - length({integer_part}) - coalesce(try_cast({exponent} AS int), 0)"
        simple_case = rf"{expr} RLIKE r'\A-?\d++(?:\.\d{{0,{data_type.scale}}})?\z'"
        general_case = f"{expr} RLIKE r'{_NUMBER_PATTERN}' AND ({significant_digits} = '' OR {required_scale} <= {data_type.scale})"
        return f"if({simple_case} OR {general_case}, {cast_expr}, NULL)"
    return (
        f"if({expr} RLIKE r'{_DATE_PATTERN}', {cast_expr}, NULL)"
        if isinstance(data_type, DateType)
        else cast_expr
    )
