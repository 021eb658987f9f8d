"""Permissive parsing of JSON pages into rows of a declared schema.

A page is accepted when its body is exactly one JSON value that is an object,
or an array whose elements are all objects.  Anything else - blank, truncated,
HTML, several top-level values, a scalar, an array holding ``null`` or a
non-object - is a corrupt page and yields no records, so that a broken response
can never pass as a smaller batch.

Fields are matched by exact name; unknown fields are ignored; a value of the
wrong JSON type becomes NULL while the rest of the record survives, except that
a number in a text field is kept as the text that stands in the page.  This is
``from_json``'s permissive mode, with two exceptions.  It writes some numbers
anew (``1.50`` as ``1.5``), so pages that may hold one are read again with the
numbers of text fields in quotes.  It also turns booleans, objects and arrays
into text; pages that may hold one are read again as Variant values.  ``from_json`` alone reads only the
first of several top-level values, so acceptance also requires that the body,
wrapped in brackets, is a JSON array of exactly one element, and of two with
another element after it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.schema import RAW_SCHEMA

CORRUPT_PAYLOAD = "corrupt_payload"


def is_single_json_value(body: Column | str = "body") -> Column:
    """True when the text is one well-formed JSON value (leading/trailing blanks allowed)."""
    b = F.col(body) if isinstance(body, str) else body
    # The parser stops at the bracket that closes the array, so text after an
    # early one is only noticed when a further element is missing.
    alone = F.json_array_length(F.concat(F.lit("["), b, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), b, F.lit(",0]"))) == 2
    return F.coalesce(alone & followed, F.lit(False))


def _may_be_no_text(record: Column, texts: list[str]) -> Column:
    """True when a text field of the record reads like a boolean, an object or an array."""
    looks = [record[n].isin("true", "false") | record[n].startswith("{") | record[n].startswith("[") for n in texts]
    return reduce(lambda a, b: a | b, [F.coalesce(x, F.lit(False)) for x in looks])


def _may_be_rewritten(record: Column, texts: list[str]) -> Column:
    """True when a text field of the record may be a number that the parser wrote anew: a fraction, a power or zero."""
    looks = [record[n].rlike(r"^-?(\d[\d.]*[.E]|Infinity|0$)") for n in texts]
    return reduce(lambda a, b: a | b, [F.coalesce(x, F.lit(False)) for x in looks])


def _numbers_in_quotes(body: Column, texts: list[str]) -> Column:
    """``body`` with quotes around the numbers of text fields, as they stand there; anything that is no JSON number stays as it is."""
    number = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
    return F.regexp_replace(body, rf'("(?:{"|".join(texts)})"\s*:\s*)({number})(?=\s*[,}}])', '$1"$2"')


def _texts_only(records: Column, body: Column, schema: T.StructType, texts: list[str]) -> Column:
    """``records`` with NULL where a text field of the body held a boolean, an object or an array."""
    typed = F.from_json(body, "array<struct<" + ", ".join(f"{n}: variant" for n in texts) + ">>")

    def field(record: Column, value: Column, name: str) -> Column:
        if name not in texts:
            return record[name].alias(name)
        wrong = F.schema_of_variant(value[name]).rlike("^(BOOLEAN|OBJECT|ARRAY)")
        return F.when(~F.coalesce(wrong, F.lit(False)), record[name]).alias(name)

    return F.zip_with(records, typed, lambda r, v: F.struct(*[field(r, v, n) for n in schema.names]))


def with_page_records(pages: DataFrame, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Add ``records`` (NULL for a corrupt page) to a DataFrame with a ``body`` column.

    The body is parsed in its own projection and then referred to by column,
    so the optimizer keeps a single parse per page instead of inlining the
    parser into every expression that looks at the result.
    """
    parse = lambda body: F.from_json(body, T.ArrayType(schema), {"allowNonNumericNumbers": "false"})
    parsed = pages.withColumns({"_parsed": parse(F.col("body")), "_single": is_single_json_value("body")})
    p = F.col("_parsed")
    accepted = F.col("_single") & p.isNotNull() & ~F.exists(p, lambda r: r.isNull())
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    if texts:
        rewritten = F.exists(p, lambda r: _may_be_rewritten(r, texts))
        parsed = parsed.withColumn("_parsed", F.when(rewritten, parse(_numbers_in_quotes(F.col("body"), texts))).otherwise(p))
        doubtful = F.exists(p, lambda r: _may_be_no_text(r, texts))
        p = F.when(doubtful, _texts_only(p, F.col("body"), schema, texts)).otherwise(p)
    return parsed.withColumn("records", F.when(accepted, p)).drop("_parsed", "_single")


def explode_records(pages: DataFrame, keep: list[str], schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """One row per record of each accepted page, with a 0-based ``record_index``.

    ``pages`` must carry ``records`` from :func:`with_page_records`; corrupt pages
    (NULL records) and empty arrays produce no rows.
    """
    fields = [F.col("_rec." + f.name).alias(f.name) for f in schema.fields]
    # The outer form plus a filter keeps Spark from inferring a size() filter
    # below the generator, which would inline (and so repeat) the JSON parse.
    return (
        pages.select(*keep, F.posexplode_outer("records").alias("record_index", "_rec"))
        .filter(F.col("record_index").isNotNull())
        .select(*keep, F.col("record_index").cast("int").alias("record_index"), *fields)
    )


def parse_records(pages: DataFrame, keep: list[str], schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Parse page bodies into records; see the module docstring for the rules."""
    return explode_records(with_page_records(pages, schema), keep, schema)


def corrupt_pages(pages: DataFrame, keep: list[str], schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Pages whose body cannot be read as records, tagged with the rule name.

    Whether a page is corrupt does not depend on the fields read, so a narrow
    ``schema`` gives the same pages for less parsing work.
    """
    return (
        with_page_records(pages, schema)
        .filter(F.col("records").isNull())
        .select(*keep, F.lit(CORRUPT_PAYLOAD).alias("rule"))
    )


def record_texts(body: Column | str = "body") -> Column:
    """Each record of an accepted page as its raw JSON text (for field-name checks)."""
    b = F.col(body) if isinstance(body, str) else body
    return F.when(F.json_array_length(b).isNotNull(), F.from_json(b, T.ArrayType(T.StringType()))).otherwise(
        F.array(b)
    )
