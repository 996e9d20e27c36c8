"""Column expressions for parsing and formatting edges and job results as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

# An edge-list line either starts with the comment prefix or has two integers and optional extra fields, tab-separated.
COMMENT_PREFIX = "#"
FIELD_SEPARATOR = "\t"
_EDGE_PATTERN = r"\A[+-]?[0-9]+\t[+-]?[0-9]+(?:\t|\z)"

# Separator between a vertex and its lists in a saved adjacency line.
ARROW = " -> "


def is_comment(line: Column) -> Column:
    """Check whether an edge-list line is a comment."""
    return line.startswith(COMMENT_PREFIX)


def starts_with_two_integers(line: Column) -> Column:
    """Check whether the first two fields are unpadded decimal integers of any size."""
    return line.rlike(_EDGE_PATTERN)


def parse_id_field(line: Column, field_number: int) -> Column:
    """Parse the field at the 1-based ``field_number`` as a bigint, returning null if the cast fails."""
    field = F.substring_index(
        F.substring_index(line, FIELD_SEPARATOR, field_number), FIELD_SEPARATOR, -1
    )
    return field.try_cast("long")


def format_edge_line(src: Column, dst: Column) -> Column:
    """Format an edge as ``1<TAB>2``."""
    return F.concat_ws(FIELD_SEPARATOR, src, dst)


def format_list(items: Column, brackets: str = "[]") -> Column:
    """Format an array as ``[1,2,3]``."""
    return F.concat(
        F.lit(brackets[0]),
        F.array_join(items.cast("array<string>"), ","),
        F.lit(brackets[1]),
    )


def format_nested(value: Column, data_type: DataType) -> Column:
    """Recursively format structs in parentheses and arrays in square brackets, e.g. ``(5,[(2,1,[4])])``."""
    if isinstance(data_type, StructType):
        fields = [
            format_nested(value[field.name], field.dataType) for field in data_type
        ]
        return F.concat(F.lit("("), F.concat_ws(",", *fields), F.lit(")"))
    if not isinstance(data_type, ArrayType):
        return value.cast("string")
    if isinstance(data_type.elementType, StructType | ArrayType):
        value = F.transform(
            value, lambda item: format_nested(item, data_type.elementType)
        )
    return format_list(value)


def join_with_arrows(*parts: Column) -> Column:
    """Concatenate columns with the arrow separator, e.g. ``(3,4) -> 1 -> (2,2)``."""
    return F.concat_ws(ARROW, *parts)


def parse_last_number(line: Column) -> Column:
    """Parse the last field of a tuple as a double."""
    return F.btrim(F.substring_index(line, ",", -1), F.lit(")")).cast("double")


def parse_leading_id(line: Column) -> Column:
    """Parse the first field of a tuple as a bigint."""
    return F.btrim(F.substring_index(line, ",", 1), F.lit("(")).cast("long")


def parse_first_id_list(text: Column) -> Column:
    """Parse the ids in the first innermost ``[...]`` of ``text``."""
    return F.split(
        F.substring_index(F.substring_index(text, "]", 1), "[", -1), ","
    ).cast("array<long>")
