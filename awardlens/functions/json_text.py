"""Reading JSON text strictly and keeping every value's text as it was written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructField, StructType

# Whatever stands before the next bare number (whole strings included), then that number.
# Outside strings, only NaN and Infinity have the letters N and I.
_BARE_NUMBER = (r'(?s)(\G(?:[^"0-9NI-]++|"(?:[^"\\]++|\\.)*+")*+)'
                r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]+)?+(?:[eE][+-]?[0-9]+)?+|-?Infinity|NaN)")
# Stands before a number that was made a string; as a character, and as JSON text writes it.
_MARK, _WRITTEN_MARK = "\x01#", r"\\u0001#"
_STRICT = {"allowSingleQuotes": "false"}
_TEXT_MAP = MapType(StringType(), StringType())


def marked_numbers(text: Column) -> Column:
    """The JSON text with its numbers written as marked strings, to be read back with :func:`as_written`.

    Spark reads a JSON number into a text column through a double, which
    respells it (``12.50``, ``1E3``) and can lose digits; a string is kept.
    """
    return F.regexp_replace(text, _BARE_NUMBER, f'$1"{_WRITTEN_MARK}$2"')


def as_written(value: Column) -> Column:
    """A value read from :func:`marked_numbers` text: a string's characters, any other value's JSON text."""
    nested = F.regexp_replace(value, f'"{_WRITTEN_MARK}([^"]*)"', "$1")
    return (F.when(value.startswith(_MARK), F.substring(value, len(_MARK) + 1, 1 << 30))
            .when(value.rlike(r"^[\[{]"), nested).otherwise(value))


def strict_object(text: Column, fields: DataType) -> Column:
    """One JSON object as a struct of its ``keys`` and its ``fields`` (read as that type, numbers marked).

    Null unless ``text`` is that object and nothing else: it is read as the only
    element of an array, and again as the value of a field. A bracket too many
    can close one of the two, never both.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", _STRICT)
    wrapped = StructType([StructField("v", fields)])
    value = F.from_json(F.concat(F.lit('{"v":'), marked_numbers(text), F.lit("}")), wrapped, _STRICT)["v"]
    found = F.struct(F.map_keys(F.get(listed, F.lit(0))).alias("keys"), value.alias("fields"))
    return F.when((F.size(listed) == 1) & F.get(listed, F.lit(0)).isNotNull() & value.isNotNull(), found)


def json_object(text: Column) -> Column:
    """One JSON object as a map of key -> value text; null unless ``text`` is that object and nothing else."""
    return F.transform_values(strict_object(text, _TEXT_MAP)["fields"], lambda _, value: as_written(value))


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, each computed once for a row however often later steps use it.

    Spark repeats a plain column's expression in every filter and column built on
    it; it doesn't look through a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))
