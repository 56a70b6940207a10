"""Column expressions that read JSON message fields the way the trip pipeline defines them.

Messages are parsed once with ``from_json`` into a struct whose id fields are strings (so a
number keeps the text it was written with, ``6.0`` stays ``"6.0"``) and whose measures are
``VARIANT`` (so the JSON type of each value is known exactly: ``true`` and ``"true"`` differ), unless all are plain numbers.
A value that is not a JSON object gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructField, StructType, VariantType

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent,
# surrounded by optional white space.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# A JSON number that has the same value as a number, as text and in every reading of a measure.
PLAIN_NUMBER = r"^(?:0|-?[1-9][0-9]{0,14})(?:\.[0-9]{1,17})?$"

# ISO-8601 local date-time with an optional fraction of up to six digits, read as UTC.
ISO_DATETIME = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def message_schema(text_fields: tuple[str, ...], variant_fields: tuple[str, ...]) -> StructType:
    fields = [StructField(f, StringType()) for f in text_fields]
    fields += [StructField(f, VariantType()) for f in variant_fields]
    return StructType(fields)


def parse_object(value: Column, kind: DataType) -> Column:
    """Parse ``value`` into ``kind`` (a struct or map); NULL unless it is one JSON object.

    The reader stops after the first complete value. The text is therefore read inside a
    larger object, whose last field is only reached if nothing but one value stands before it. A text that
    closes the list itself must open another field to end well, so the fields of texts with a bracket are counted."""
    frame = StructType([StructField("values", ArrayType(kind)), StructField("end", BooleanType())])
    text = F.concat(F.lit('{"values":['), value, F.lit('],"end":true}'))
    parsed = F.array(F.from_json(text, frame, {"allowSingleQuotes": "false"}))
    fields = F.from_json(text, "map<string, string>", {"allowSingleQuotes": "false"})
    whole = ~value.contains("]") | (F.size(fields) == len(frame))
    # As the variable of a transform, the parsed value is computed once and tested freely.
    return F.get(F.transform(
        parsed, lambda p: F.when(p["end"] & (F.size(p["values"]) == 1) & whole, F.get(p["values"], F.lit(0)))), F.lit(0))


def json_type(v: Column) -> Column:
    """JSON type of a variant value: string, number, boolean, null, array or object."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )


def _is_number(t: Column) -> Column:
    return t.startswith("DECIMAL") | t.isin(*_NUMERIC_TYPES)


def _as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def _decimal_text(s: Column) -> Column:
    """The number held by a decimal-number string, else NULL."""
    num = F.regexp_extract(s, DECIMAL_TEXT, 1)
    return F.when(num != "", num.try_cast("double"))


def _finite(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def strict_measure(v: Column, t: Column | None = None) -> Column:
    """Strict numeric reading of a trip measure; NULL means the message must be rejected.

    Missing-like values (absent, null, false, 0, '', [], {}, NaN bare or quoted) give 0,
    true gives 1, numbers and decimal-number strings give their value (negatives kept).
    Anything else, infinities included, gives NULL.
    """
    t = F.schema_of_variant(v) if t is None else t
    s = F.try_variant_get(v, "$", "string")
    d = _as_double(v)
    text = v.cast("string")
    from_string = (
        F.when(s == "", F.lit(0.0))
        .when(F.trim(s) == "NaN", F.lit(0.0))
        .otherwise(_finite(_decimal_text(s)))
    )
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(0.0))
        .when(t == "BOOLEAN", d)
        .when(_is_number(t), F.when(F.isnan(d), F.lit(0.0)).otherwise(_finite(d)))
        .when(t == "STRING", from_string)
        .when(t.startswith("ARRAY") & (text == "[]"), F.lit(0.0))
        .when(t.startswith("OBJECT") & (text == "{}"), F.lit(0.0))
    )


def lenient_measure(v: Column, t: Column | None = None) -> Column:
    """Lenient numeric reading: any value that is not a finite number (or true) becomes 0."""
    t = F.schema_of_variant(v) if t is None else t
    s = F.try_variant_get(v, "$", "string")
    d = _as_double(v)
    value = (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None))
        .when(t == "BOOLEAN", d)
        .when(_is_number(t), _finite(d))
        .when(t == "STRING", _finite(_decimal_text(s)))
    )
    return F.coalesce(value, F.lit(0.0))


def aggregate_measure(v: Column, t: Column | None = None) -> Column:
    """Numeric field of a window-result message: absent or null give 0; a number or a
    decimal-number string gives its value if finite; anything else gives NULL (skip the message)."""
    t = F.schema_of_variant(v) if t is None else t
    s = F.try_variant_get(v, "$", "string")
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(0.0))
        .when(_is_number(t), _finite(_as_double(v)))
        .when(t == "STRING", _finite(_decimal_text(s)))
    )


def whole_count(x: Column) -> Column:
    """A numeric count as BIGINT; NULL if it is not finite or too large for one."""
    return _finite(x).try_cast("long")


def optional_number(v: Column, t: Column | None = None) -> Column:
    """A numeric field read for display: its value when numeric, else NULL."""
    t = F.schema_of_variant(v) if t is None else t
    s = F.try_variant_get(v, "$", "string")
    return F.when(_is_number(t), _as_double(v)).when(t == "STRING", _decimal_text(s))


def variant_type(v: Column) -> Column:
    """The variant's type name; compute it once in its own projection and pass it to the
    coercions, which test it several times."""
    return F.schema_of_variant(v)


def is_plain(text: Column) -> Column:
    """Whether a measure read as text is a plain number, absent or null."""
    return F.coalesce(text.rlike(PLAIN_NUMBER), F.lit(True))


def is_json_integer(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\(\d+,0\)$")


def iso_timestamp(s: Column) -> Column:
    """ISO-8601 date-time text read as UTC; anything else gives NULL."""
    return F.try_to_timestamp(s, F.lit(ISO_DATETIME))
