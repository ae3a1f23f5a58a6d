"""Typed accessors for dirty JSON. An invalid value becomes null without affecting other fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.constants import typed_literal

_PARSED_COLUMN = "_parsed_json"
_END_SENTINEL = "the text ends here"

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]{1,300}(\.[0-9]*)?|\.[0-9]+) *\z"


def parse_objects(df: DataFrame, json_col: str) -> DataFrame:
    """Parse ``json_col`` once into the variant column that this module's accessors read.

    The result is null unless the text is exactly one well-formed JSON object. Spark's parser
    ignores content after the first value, so the text is wrapped in an array ending in a sentinel.
    The sentinel is the second element only if there is no trailing content.

    Duplicate keys resolve to the last value. This requires a Spark setting that is read at
    execution time, so it is enabled for the session and not restored afterwards.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), F.col(json_col), F.lit(f',"{_END_SENTINEL}"]'))
    )
    # The generator blocks predicate pushdown, so downstream filters don't each reparse the JSON.
    parsed_df = df.withColumn(_PARSED_COLUMN, F.explode_outer(F.array(wrapped)))
    is_single_value = (
        F.try_variant_get(_PARSED_COLUMN, "$[1]", "string") == _END_SENTINEL
    )
    value = F.try_variant_get(_PARSED_COLUMN, "$[0]", "variant")
    return parsed_df.withColumn(
        _PARSED_COLUMN,
        F.when(is_single_value & F.col(json_col).rlike(r"\A\s*\{"), value),
    )


def explode_objects(
    parsed_df: DataFrame, path: str, condition: Column, index_col: str
) -> DataFrame:
    """Explode the array at ``path`` into one row per element, which the accessors then read.

    ``index_col`` holds the 0-based array index. A row that has no elements or fails ``condition``
    is kept once, with a null index and a null object.
    """
    elements = F.when(condition, field(path, "array<variant>"))
    other_cols = [name for name in parsed_df.columns if name != _PARSED_COLUMN]
    return parsed_df.select(
        *other_cols, F.posexplode_outer(elements).alias(index_col, _PARSED_COLUMN)
    )


def is_object() -> Column:
    return F.col(_PARSED_COLUMN).isNotNull()


def top_level_fields() -> Column:
    """Return the object's top-level fields as a map from name to variant."""
    return F.try_variant_get(_PARSED_COLUMN, "$", "map<string, variant>")


def field(path: str, data_type: str = "string") -> Column:
    """Extract the value at ``path`` as ``data_type``; null if it is missing or the cast fails."""
    return F.try_variant_get(_PARSED_COLUMN, f"$.{path}", data_type)


def get_integer(path: str) -> Column:
    """Extract a 64-bit integer, quoted or not, ignoring surrounding spaces; null if invalid."""
    text = field(path)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def number(path: str) -> Column:
    """Extract a finite number or quoted decimal, ignoring surrounding spaces; null if invalid."""
    text = field(path)
    is_unquoted_scientific = text.contains("E") & (
        F.schema_of_variant(field(path, "variant")) == "DOUBLE"
    )
    return F.when(
        text.rlike(_DECIMAL_PATTERN) | is_unquoted_scientific, text.try_cast("double")
    )


def array_length(path: str) -> Column:
    """Return the length of the array at ``path``, or 0 if the value is not an array."""
    # Only the size matters, and boolean is the element type with the cheapest failed cast.
    return F.coalesce(F.array_size(field(path, "array<boolean>")), F.lit(0))


def json_type(value: Column | str) -> Column:
    """Return a variant's JSON type: null, boolean, number, string, array or object."""
    type_names = {
        "VOID": "null",
        "BOOL": "boolean",
        "STRI": "string",
        "ARRA": "array",
        "OBJE": "object",
    }
    type_by_prefix = typed_literal(type_names, "map<string, string>")
    prefix = F.substring(F.schema_of_variant(value), 1, 4)
    return F.coalesce(F.try_element_at(type_by_prefix, prefix), F.lit("number"))
