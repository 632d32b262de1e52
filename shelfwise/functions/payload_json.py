"""Book documents: parsing fetched JSON bodies into typed catalog columns.

A body is parsed once into a VARIANT with ``try_parse_json``; the shape checks and
every field come from that one value, so no body is parsed twice. The checks use
``schema_of_variant`` of each known key, which tells a list from an object from a
scalar exactly (a plain string schema would turn lists into their JSON text).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Outcome labels of a landed payload, in the order they are tested.
FETCH_ERROR = "fetch_error"
MALFORMED = "malformed"
NO_TITLE = "no_title"
OK = "ok"

# Text keys of a book document, in the order of the catalog columns.
TEXT_KEYS = ["title", "origin_title", "alt_title", "alt", "author_intro", "publisher",
             "pubdate", "pages", "price", "image", "summary", "catalog"]
# Keys that must hold lists.
LIST_KEYS = ["author", "translator", "tags"]

TAG_TYPE = T.StructType([T.StructField("count", T.StringType()),
                         T.StructField("name", T.StringType()),
                         T.StructField("title", T.StringType())])
SERIES_TYPE = T.StructType([T.StructField("id", T.StringType()),
                            T.StructField("title", T.StringType())])

END = "#end"
# A number outside strings, after everything since the number before it.
NUMBER = r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'

# Typed document columns, in output order.
DOCUMENT_FIELDS = [
    ("title", T.StringType()), ("origin_title", T.StringType()), ("alt_title", T.StringType()),
    ("alt", T.StringType()), ("author", T.ArrayType(T.StringType())),
    ("translator", T.ArrayType(T.StringType())), ("author_intro", T.StringType()),
    ("tags", T.ArrayType(TAG_TYPE)), ("series", SERIES_TYPE), ("publisher", T.StringType()),
    ("pubdate", T.StringType()), ("pages", T.StringType()), ("price", T.StringType()),
    ("image", T.StringType()), ("summary", T.StringType()), ("catalog", T.StringType()),
]


def _key(v: Column, key: str) -> Column:
    return F.variant_get(v, f"$.{key}", "variant")


def _kind(v: Column, key: str) -> Column:
    """Schema text of one key's value: null when absent, 'VOID' for JSON null."""
    return F.schema_of_variant(_key(v, key))


# Each check reads the kind once, so the schema of a key is computed once per row.
def _is_list_or_null(kind: Column) -> Column:
    return F.coalesce(kind.rlike("^(ARRAY|VOID)"), F.lit(True))


def _is_object_or_null(kind: Column) -> Column:
    return F.coalesce(kind.rlike("^(OBJECT|VOID)"), F.lit(True))


def _is_scalar_or_null(kind: Column) -> Column:
    return F.coalesce(~kind.rlike("^(ARRAY|OBJECT)"), F.lit(True))


def parse_listed(body: Column) -> Column:
    """A body that begins like a JSON object, parsed as the first element of a list.

    The parser stops after the first value. So the list ends with a marker, which shows
    whether any text follows the object.
    """
    return F.when(body.rlike("^[ \\t\\r\\n]*\\{"), F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{END}"]'))))


def only_object(listed: Column) -> Column:
    """The object in the result of ``parse_listed`` when no text follows it, else null.

    ``listed`` is read three times, so it should be a column and not the parse itself.
    """
    alone = F.try_variant_get(listed, "$[1]", "string").eqNullSafe(END) & F.variant_get(
        listed, "$[2]", "variant").isNull()
    return F.when(alone, F.variant_get(listed, "$[0]", "variant"))


def quote_numbers(body: Column) -> Column:
    """JSON text with its numbers turned into strings, which keeps them as they are written."""
    return F.regexp_replace(body, NUMBER, '$1"$2"')


def shape_ok(v: Column) -> Column:
    """True when every known key of the document has the shape the catalog needs."""
    checks = [_is_list_or_null(_kind(v, k)) for k in LIST_KEYS]
    checks.append(_is_object_or_null(_kind(v, "series")))
    checks += [_is_scalar_or_null(_kind(v, k)) for k in TEXT_KEYS]
    elements = F.try_variant_get(v, "$.tags", "array<variant>")
    bad_element = F.exists(elements, lambda e: ~_is_object_or_null(F.schema_of_variant(e)))
    checks.append(~F.coalesce(bad_element, F.lit(False)))
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return ok


def outcome(body: Column, v: Column) -> Column:
    """Label a payload: fetch_error, malformed, no_title or ok, tested in that order."""
    has_title = F.coalesce(_kind(v, "title") != "VOID", F.lit(False))
    return (F.when(body.isNull(), F.lit(FETCH_ERROR))
            .when(v.isNull() | ~shape_ok(v), F.lit(MALFORMED))
            .when(~has_title, F.lit(NO_TITLE))
            .otherwise(F.lit(OK)))


def document_columns(v: Column, corrupt: Column) -> list[Column]:
    """Typed document fields, all null for a corrupt document."""
    cols = []
    for name, dtype in DOCUMENT_FIELDS:
        value = F.try_variant_get(v, f"$.{name}", dtype.simpleString())
        cols.append(F.when(~corrupt, value).cast(dtype).alias(name))
    return cols


def join_list(c: Column) -> Column:
    """Comma-join a list in source order; a null element prints as 'null', none gives ''."""
    return F.coalesce(F.array_join(c, ",", "null"), F.lit(""))


def join_tag_names(tags: Column) -> Column:
    return join_list(F.transform(tags, lambda t: t["name"]))
