"""Column helpers over VARIANT values parsed from landed JSON bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Put after a text within brackets, to see whether the text before was read to its end.
END = "<end of text>"


def parse(body: Column | str) -> Column:
    """Parse JSON text into a VARIANT; null when the text is not one valid JSON value.

    Spark's parser stops after the first value.  As the first of two elements in brackets, the
    text is whole only if the second one is found right after it.
    """
    text = F.col(body) if isinstance(body, str) else body
    def first(marked: Column) -> Column:
        whole = (F.try_variant_get(marked, "$[1]", "string") == END) & F.try_variant_get(marked, "$[2]", "variant").isNull()
        return F.when(whole, F.try_variant_get(marked, "$[0]", "variant"))

    # As the argument of a lambda function, the parsed text is there for all three look-ups.
    return F.transform(F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]')))), first)[0]


def parse_once(body: Column | str) -> Column:
    """:func:`parse` for a column that later steps read often.

    Spark puts a plain column's expression in place of each use, which parses the text every time.
    It does not do so with the rows of ``explode``, here one for each text.
    """
    return F.explode(F.array(parse(body)))


def get(v: Column, path: str, ddl: str) -> Column:
    """Read ``path`` of a variant as ``ddl``; null when absent or not convertible."""
    return F.try_variant_get(v, path, ddl)


def has_key(v: Column, key: str) -> Column:
    """True when the top-level object has ``key``, even with a JSON null value.

    Read as a variant, a missing key is SQL NULL while a key holding JSON null is
    a variant null, which is not SQL NULL.
    """
    return F.coalesce(F.try_variant_get(v, f"$.{key}", "variant").isNotNull(), F.lit(False))


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object."""
    return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def as_array(v: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; null for anything else."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_integer(v: Column, path: str) -> Column:
    """True when ``path`` holds a JSON integer (not a string, float or null)."""
    sub = F.try_variant_get(v, path, "variant")
    return F.coalesce(F.schema_of_variant(sub) == F.lit("BIGINT"), F.lit(False))


def non_null(v: Column, path: str) -> Column:
    """True when ``path`` is present and not JSON null."""
    sub = F.try_variant_get(v, path, "variant")
    return F.coalesce(sub.isNotNull() & ~F.is_variant_null(sub), F.lit(False))


def name_list_sql(v: str = "v", path: str = "$.labels") -> str:
    """SQL text of :func:`name_list`, for projections built with ``selectExpr``."""
    return (f"coalesce(transform(try_variant_get({v}, '{path}', 'array<variant>'), "
            f"e -> try_variant_get(e, '$.name', 'string')), cast(array() AS array<string>))")


def name_list(v: Column, path: str = "$.labels") -> Column:
    """Names of the elements of an array of objects, in order; [] when not an array."""
    items = F.try_variant_get(v, path, "array<variant>")
    names = F.transform(items, lambda e: F.try_variant_get(e, "$.name", "string"))
    return F.coalesce(names, F.array().cast("array<string>"))
