"""JSON payload predicates and schema helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_object(c: Column) -> Column:
    """The payload as a VARIANT when it is exactly one JSON object, else null.

    The text is parsed once, as the first element of an array closed by a hash of the
    text: only a text that is one whole JSON value leaves that hash in second place, so
    anything after the object makes the payload malformed.  Of a repeated key the last value
    counts, which the session has to allow.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64(c)
    both = F.try_parse_json(F.concat(F.lit("["), c, F.lit(","), mark.cast("string"), F.lit("]")))
    alone = (F.try_variant_get(both, "$[1]", "long") == mark) & F.try_variant_get(both, "$[2]", "variant").isNull()
    value = F.try_variant_get(both, "$[0]", "variant")
    return F.when(alone & F.schema_of_variant(value).startswith("OBJECT"), value)


def is_json_object(c: Column) -> Column:
    """True when the text is exactly one JSON object; false otherwise, null input included."""
    return F.coalesce(parse_object(c).isNotNull(), F.lit(False))


def object_entries(c: Column) -> Column:
    """Top-level entries of a JSON object payload as MAP<STRING, VARIANT>; null when not an object."""
    return F.try_variant_get(parse_object(c), "$", "map<string,variant>")


def variant_type(type_text: str) -> T.DataType:
    """The type a column needs to hold every value of a merged variant schema.

    Objects become structs, numbers with a fraction DOUBLE; fields seen only as
    null and fields of conflicting types become STRING.  Keys are kept as written.
    """
    ddl = re.sub(r"`(?:[^`]|``)*`|OBJECT<", lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], type_text)
    return _storable(T.DataType.fromDDL(ddl))


def _storable(t: T.DataType) -> T.DataType:
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _storable(f.dataType)) for f in sorted(t, key=lambda f: f.name)])
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_storable(t.elementType))
    if isinstance(t, T.DecimalType):
        return T.DoubleType()
    return T.StringType() if isinstance(t, (T.NullType, T.VariantType)) else t
