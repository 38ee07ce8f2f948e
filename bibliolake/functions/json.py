"""Parse article records from JSON text, and render articles back to JSON.

A record is accepted only when it is one JSON object whose known fields have the article
types. Parsing is a single ``from_json`` pass with a corrupt-record field:

* integer fields are typed, so Spark's parser flags quoted (``"7"``) or fractional (``12.0``)
  values and out-of-range numbers; the lenient form reads them as variants and coerces the
  quoted-digit and whole-number shapes instead;
* string fields (and the author ``org`` and ``name``) are read as variants, which keeps each
  value together with its JSON type, so a number, list or object in a string field is
  rejected rather than turned into text;
* the text is parsed as the only element of a list (``{"a":[<text>]}``), so anything after the
  object (a trailing comma, more text, a second object) is a syntax error, and the list must
  hold exactly one object.

Unknown fields are skipped by the parser and missing or JSON-null fields become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bibliolake.schema import ARTICLE_COLUMNS, ARTICLE_SCHEMA, INTEGER_FIELDS

CORRUPT = "_corrupt_record"

STRING_FIELDS = tuple(
    f.name for f in ARTICLE_SCHEMA.fields if isinstance(f.dataType, T.StringType)
)
_AUTHOR_STRINGS = ("org", "name")
_OPTIONS = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}

# A JSON string holding an optionally signed decimal integer ("\z": the very end, so a
# trailing line terminator does not slip through as Java's "$" would let it).
_INT_TEXT = r"^[+-]?[0-9]+\z"
# The text of a whole-valued decimal number, such as 12 or 12.000.
_WHOLE_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.0*)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _record_schema(lenient: bool) -> T.StructType:
    """How a record is read: string fields (and lenient integer fields) as variants."""
    variant = T.VariantType()
    author = T.StructType(
        [
            T.StructField("id", variant if lenient else T.LongType()),
            T.StructField("org", variant),
            T.StructField("name", variant),
        ]
    )
    fields = []
    for f in ARTICLE_SCHEMA.fields:
        if f.name in STRING_FIELDS or (lenient and f.name in INTEGER_FIELDS):
            fields.append(T.StructField(f.name, variant))
        elif f.name == "authors":
            fields.append(T.StructField("authors", T.ArrayType(author)))
        else:
            fields.append(f)
    return T.StructType(fields)


def _wrapped(record: T.StructType) -> T.StructType:
    """A one-field object holding a list of records, plus the corrupt-record field."""
    return T.StructType(
        [T.StructField("a", T.ArrayType(record)), T.StructField(CORRUPT, T.StringType())]
    )


# Reads any value that is an object, or a list of objects, for its syntax alone: no record has the field.
_NO_FIELD = T.StructType([T.StructField("no such field", T.StringType())])
_OBJECT = T.StructType([T.StructField("o", _NO_FIELD), T.StructField(CORRUPT, T.StringType())])
_LISTED = T.StructType(
    [T.StructField("o", T.ArrayType(T.ArrayType(_NO_FIELD))), T.StructField(CORRUPT, T.StringType())]
)
_STRICT_WRAPPED = _wrapped(_record_schema(lenient=False))
_LENIENT_WRAPPED = _wrapped(_record_schema(lenient=True))


def _string_of(v: Column) -> tuple[Column, Column]:
    """``(text, bad)`` for a variant read from a string field: bad unless a string or null."""
    kind = F.schema_of_variant(v)
    bad = v.isNotNull() & ~kind.isin("STRING", "VOID")
    return F.variant_get(v, "$", "string"), bad


def _int_of(v: Column, target: str) -> tuple[Column, Column]:
    """``(value, bad)`` for a variant read from an integer field, coercing leniently.

    Accepted: a JSON integer, a JSON number with zero fraction, or a JSON string of an
    optionally signed decimal integer, each within the target type's range.
    """
    kind = F.schema_of_variant(v)
    as_text = F.try_variant_get(v, "$", "string")
    as_double = F.try_variant_get(v, "$", "double")
    is_null = v.isNull() | F.is_variant_null(v)
    integral = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    # A decimal is whole when its text has no non-zero digit after the point; compared as text,
    # so no rounding can make 1.5 look whole.
    decimal_whole = kind.startswith("DECIMAL") & as_text.rlike(_WHOLE_DECIMAL_TEXT)
    value = (
        F.when(is_null, F.lit(None))
        .when(kind == "STRING", F.when(as_text.rlike(_INT_TEXT), as_text.try_cast(target)))
        .when(integral, F.try_variant_get(v, "$", target))
        .when(decimal_whole, F.regexp_extract(as_text, r"^([+-]?[0-9]+)", 1).try_cast(target))
        .when(kind.isin("DOUBLE", "FLOAT") & (as_double == F.floor(as_double)),
              as_double.try_cast(target))
    )
    return value, ~is_null & value.isNull()


def parse_json_record(c, lenient: bool = False) -> Column:
    """The raw parse of one record's JSON text, as the only element of a list.

    Returns a struct whose ``a`` holds the parsed values (fields as read) and whose
    ``_corrupt_record`` is set on any syntax error or type mismatch. Feed it to
    :func:`typed_article`. Keep the raw parse in a column of its own (select it, then derive
    from it in a later ``select``), so Spark parses each line once instead of once per field.
    """
    text = F.concat(F.lit('{"a":['), _col(c), F.lit("\n]}"))
    parsed = F.from_json(text, _LENIENT_WRAPPED if lenient else _STRICT_WRAPPED, _OPTIONS)
    return _if_well_formed(F.concat(F.lit('{"o":'), _col(c), F.lit("\n}")), _OBJECT, parsed)


def _if_well_formed(text: Column, schema: T.StructType, parsed: Column) -> Column:
    """``parsed``, or null if ``text`` (the same value in another wrapper) has a syntax error.

    A value that closes its wrapper early would hide what follows it, since the parser stops at
    the wrapper's end. It can't close a list and an object alike, so one of the two parses fails.
    """
    return F.when(F.from_json(text, schema, _OPTIONS).getField(CORRUPT).isNull(), parsed)


def typed_fields(raw: Column, lenient: bool = False) -> tuple[Column, Column]:
    """``(article struct, bad)`` from one raw parsed object (no corrupt-record check).

    ``bad`` is true when a field's JSON type does not fit the article type (null when the
    object itself is null).
    """
    bad = F.lit(False)
    values = {}
    for name in STRING_FIELDS:
        values[name], is_bad = _string_of(raw.getField(name))
        bad = bad | is_bad
    if lenient:
        for name, target in (("id", "bigint"), ("year", "int"), ("n_citation", "int")):
            values[name], is_bad = _int_of(raw.getField(name), target)
            bad = bad | is_bad

    def entry_id(a):
        return _int_of(a.getField("id"), "bigint") if lenient else (a.getField("id"), F.lit(False))

    def entry_bad(a):
        flags = [_string_of(a.getField(n))[1] for n in _AUTHOR_STRINGS] + [entry_id(a)[1]]
        out = flags[0]
        for f in flags[1:]:
            out = out | f
        return a.isNotNull() & out

    authors = raw.getField("authors")
    values["authors"] = F.transform(
        authors,
        lambda a: F.when(a.isNull(), F.lit(None)).otherwise(
            F.struct(
                entry_id(a)[0].alias("id"),
                _string_of(a.getField("org"))[0].alias("org"),
                _string_of(a.getField("name"))[0].alias("name"),
            )
        ),
    )
    bad = bad | F.coalesce(F.exists(authors, entry_bad), F.lit(False))
    article = F.struct(*[values.get(n, raw.getField(n)).alias(n) for n in ARTICLE_COLUMNS])
    return article, bad


def typed_article(raw: Column, lenient: bool = False) -> tuple[Column, Column]:
    """``(article struct, ok)`` from :func:`parse_json_record`.

    ``ok`` is false for null text, syntax errors, anything but exactly one JSON object, and
    type mismatches; the struct's fields are meaningful only where ``ok`` is true.
    """
    records = raw.getField("a")
    record = F.get(records, 0)
    article, bad = typed_fields(record, lenient)
    ok = (
        raw.isNotNull()
        & raw.getField(CORRUPT).isNull()
        & (F.size(records) == 1)
        & record.isNotNull()
        & ~bad
    )
    return article, ok


def parse_json_array_file(c) -> Column:
    """The raw parse of a whole JSON-array text: a struct whose field ``a`` holds the elements.

    The text is wrapped as the value of a one-field object, so a syntax error anywhere
    (including text after the closing bracket) or a type mismatch at any depth sets the
    corrupt-record field. Feed it to :func:`typed_array`.
    """
    wrapped = F.concat(F.lit('{"a":'), _col(c), F.lit("\n}"))
    listed = F.concat(F.lit('{"o":['), _col(c), F.lit("\n]}"))
    return _if_well_formed(listed, _LISTED, F.from_json(wrapped, _STRICT_WRAPPED, _OPTIONS))


def typed_array(raw: Column) -> tuple[Column, Column]:
    """``(list of article structs, ok)`` from :func:`parse_json_array_file`.

    ``ok`` requires a JSON array (not null) whose every element is an object of the article
    types.
    """
    elements = raw.getField("a")
    articles = F.transform(elements, lambda e: typed_fields(e)[0])
    bad = F.exists(elements, lambda e: e.isNull() | typed_fields(e)[1])
    ok = raw.isNotNull() & raw.getField(CORRUPT).isNull() & elements.isNotNull() & ~bad
    return articles, ok


def article_fields(parsed: Column, ok: Column | None = None) -> list[Column]:
    """The thirteen article columns from a parsed struct; all null where ``ok`` is false."""
    cols = []
    for name in ARTICLE_COLUMNS:
        value = parsed.getField(name)
        if ok is not None:
            value = F.when(ok, value)
        cols.append(value.alias(name))
    return cols


def article_to_json() -> Column:
    """Serialise the article columns of the current row to a JSON object.

    Null fields are omitted, inside author entries too; a null list element is written as JSON
    ``null``. Text is written as UTF-8 characters.
    """
    return F.to_json(F.struct(*[F.col(n) for n in ARTICLE_COLUMNS]))
