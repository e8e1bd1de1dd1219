"""JSON expressions over Spark's VARIANT type.

A value is parsed once with ``try_parse_json`` and fields are read from the
variant.  Variant keeps the JSON type of every field, which text extraction
loses: ``"5"`` is text while ``5`` is an integer, and ``2000.0`` is a decimal
number, not an integer.  Malformed or truncated text parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON kinds reported by ``json_kind``.
KINDS = ["string", "integer", "number", "boolean", "null", "object", "array"]


def parse(value: Column) -> Column:
    """Variant of a JSON text, or null when the text is not valid JSON."""
    return F.try_parse_json(value)


# Text that is a number, with blanks around it at most.
NUMBER_TEXT = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def is_object_text(value: Column) -> Column:
    """True when the text starts, after JSON white space, with ``{``."""
    return F.ltrim(value, F.lit(" \t\n\r")).startswith("{")


def parse_object(value: Column) -> Column:
    """Variant of a JSON object text; null for null, malformed or non-object text.

    The parser ignores what follows a complete value.  The text is therefore parsed as the
    first of two elements of an array: only if the second is the closing mark, and the last
    element, does the text hold one object and nothing else.
    """
    closed = F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"end"]')))

    def only(pair: Column) -> Column:
        ends = (F.try_variant_get(pair, "$[1]", "string") == "end") & F.try_variant_get(pair, "$[2]", "variant").isNull()
        return F.when(ends, F.try_variant_get(pair, "$[0]", "variant"))

    return F.when(is_object_text(value), F.transform(F.array(closed), only)[0])


# Control characters, which JSON text never holds as such, that stand for parts of it in ``fields_as_written``.
_BACKSLASH, _ESCAPED_QUOTE, _ESCAPED_BACKSLASH, _NUMBER, _STRING = (chr(i) for i in range(1, 6))


def fields_as_written(value: Column) -> Column:
    """The top-level fields of a JSON object text: an array of (field, value, kind), null unless ``value`` is a JSON object.

    ``value`` is the decoded text of a string, null for JSON null, and for everything else the text as it stands there, without the white
    space outside strings: ``1e3``, ``[1.50]`` and long numbers keep their digits, nested strings their escapes. ``kind`` is one of
    ``KINDS``; an integer is written without fraction or exponent. The last field of a name counts.

    Parsing and writing again would change numbers and escapes. So they are hidden from the parser first: numbers become
    marked strings, backslashes other characters; afterwards they are put back.
    """
    escaped = F.replace(F.replace(value, F.lit("\\\\"), F.lit(_ESCAPED_BACKSLASH)), F.lit('\\"'), F.lit(_ESCAPED_QUOTE))
    pieces = F.split(F.replace(escaped, F.lit("\\"), F.lit(_BACKSLASH)), '"', -1)  # outside and inside strings by turns
    number = F.lit(f'"{_NUMBER}$0"')
    hidden = F.array_join(F.transform(pieces, lambda p, i: F.when(i % 2 == 0, F.regexp_replace(p, F.lit("-?[0-9][-+.0-9eE]*"), number)).otherwise(F.concat(F.lit(f'"{_STRING}'), p, F.lit('"')))), "")

    def restored(text: Column) -> Column:
        # The writer escapes the marks, and some other characters. Read as the content of one string, all are plain again.
        quoted = F.concat(F.lit('["'), F.replace(text, F.lit('"'), F.lit('\\"')), F.lit('"]'))
        text = F.replace(F.from_json(quoted, "array<string>")[0], F.lit(_STRING), F.lit(""))
        text = F.regexp_replace(text, f'"{_NUMBER}([^"]*)"', "$1")
        for mark, written in ((_BACKSLASH, "\\"), (_ESCAPED_QUOTE, '\\"'), (_ESCAPED_BACKSLASH, "\\\\")):
            text = F.replace(text, F.lit(mark), F.lit(written))
        return text

    def one(pair: Column) -> Column:
        plain, raw = pair["plain"], pair["raw"]["value"]
        text, number = raw.startswith(_STRING), raw.startswith(_NUMBER)
        shown = F.when(text, plain["value"]).when(number, F.substring(raw, 2, 2**31 - 1)).otherwise(restored(raw))
        kind = (
            F.when(raw.isNull(), "null").when(text, "string").when(number & raw.rlike("[.eE]"), "number").when(number, "integer")
            .when(raw.startswith("{"), "object").when(raw.startswith("["), "array").otherwise("boolean")
        )
        return F.struct(plain["key"].alias("field"), shown.alias("value"), kind.alias("kind"))

    entries = lambda text, **options: F.map_entries(F.from_json(text, "map<string,string>", options))
    pairs = F.arrays_zip(entries(value).alias("plain"), entries(hidden, allowUnquotedControlChars="true").alias("raw"))

    def last_ones(found: Column) -> Column:
        names = F.transform(found, lambda f: f["field"])
        later = lambda f, i: F.array_position(F.slice(names, i + 2, F.size(names)), f["field"]) == 0
        return F.when(F.size(F.array_distinct(names)) == F.size(names), found).otherwise(F.filter(found, later))

    return F.when(parse_object(value).isNotNull(), F.transform(F.array(F.transform(pairs, one)), last_ones)[0])


def field(v: Column, path: str) -> Column:
    """The variant at ``path`` (``$.a.b``); null when absent."""
    return F.try_variant_get(v, path, "variant")


def json_kind(v: Column) -> Column:
    """JSON type of a variant: string, integer, number, boolean, null, object or array.

    Null (SQL) when the variant itself is absent.  An integer is a number written
    without fraction or exponent: variant stores those as BIGINT, or as a DECIMAL
    of scale 0 with 19 or more digits when they do not fit 64 bits.  A number
    written with a fraction, such as ``2000.0``, is a DECIMAL with fewer digits or a
    DOUBLE.
    """
    t = F.schema_of_variant(v)
    big_integer = t.rlike(r"^DECIMAL\((19|[2-3][0-9]),0\)$")
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t == "STRING", "string")
        .when((t == "BIGINT") | big_integer, "integer")
        .when(t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT"), "number")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("other")
    )


def text_value(f: Column) -> Column:
    """A field variant's text when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(f, "$", "string"))


def int64_value(f: Column) -> Column:
    """A field variant's value when it is a JSON integer within 64 bits, else null."""
    return F.when(F.schema_of_variant(f) == "BIGINT", F.try_variant_get(f, "$", "bigint"))


def count_value(f: Column) -> Column:
    """The indexer's count rule on a field variant: a 64-bit integer as is, any other number 0.

    Null when the field is absent, null, text, boolean, object or array.
    """
    t = F.schema_of_variant(f)
    return (
        F.when(t == "BIGINT", F.try_variant_get(f, "$", "bigint"))
        .when(t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT"), F.lit(0).cast("long"))
    )


def lenient_int_value(f: Column) -> Column:
    """The balance job's amount rule on a field variant.

    An integer as is; another number truncated toward zero; text holding a number
    parsed and truncated; ``true`` is 1; anything else (absent, null, false, other
    text, objects, arrays) is 0.
    """
    as_long = F.try_variant_get(f, "$", "bigint")
    via_double = F.try_variant_get(f, "$", "double").try_cast("long")
    t = F.schema_of_variant(f)
    usable = f.isNotNull() & ~t.startswith("OBJECT") & ~t.startswith("ARRAY")
    text = F.try_variant_get(f, "$", "string")
    exact = F.coalesce(F.trim(text).try_cast("decimal(38,9)").try_cast("long"), via_double)
    number = F.when(t != "STRING", F.coalesce(as_long, via_double)).when(text.rlike(NUMBER_TEXT), exact)
    return F.coalesce(F.when(usable, number), F.lit(0)).cast("long")


def text_or_null(v: Column, path: str) -> Column:
    """The field's text when it is a JSON string, else null."""
    return text_value(field(v, path))


def int64_or_null(v: Column, path: str) -> Column:
    """The field's value when it is a JSON integer within 64 bits, else null."""
    return int64_value(field(v, path))


def int64_or_zero(v: Column, path: str) -> Column:
    """``count_value`` of the field at ``path``."""
    return count_value(field(v, path))


def lenient_int(v: Column, path: str) -> Column:
    """``lenient_int_value`` of the field at ``path``."""
    return lenient_int_value(field(v, path))
