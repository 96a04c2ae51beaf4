"""Display strings, prompts and text measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space, Unicode-aware, as removed before a gazetteer lookup.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_company(name: Column | str, company: Column | str) -> Column:
    """``name (company)``, each missing part written as the text None."""
    return F.concat(F.coalesce(_col(name), F.lit("None")), F.lit(" ("),
                    F.coalesce(_col(company), F.lit("None")), F.lit(")"))


def place_key(location: Column | str) -> Column:
    """Gazetteer lookup key of a free-text location: lower case, outer space removed."""
    return F.lower(F.regexp_replace(_col(location), _OUTER_SPACE, ""))


def title_prompt(title: Column | str, repo_name: Column | str, n_words: int = 1) -> Column:
    """Prompt asking a language model for a short summary of an issue title."""
    if n_words not in (1, 3):
        raise ValueError("n_words must be 1 or 3")
    words = "one word" if n_words == 1 else "three word"
    return F.concat(F.lit(f"Give me a {words} summary of the following GitHub "),
                    _col(repo_name), F.lit(" issue title: "), _col(title))


def utf8_bytes(text: Column | str) -> Column:
    """Length of a text in UTF-8 bytes."""
    return F.octet_length(_col(text)).cast("bigint")


def code_points(text: Column | str) -> Column:
    """Number of Unicode code points of a text."""
    return F.char_length(_col(text)).cast("bigint")


def without_outer_space(text: Column | str) -> Column:
    """A text without the Unicode white space around it."""
    return F.regexp_replace(_col(text), r"^\p{IsWhite_Space}+|(?<!\p{IsWhite_Space})\p{IsWhite_Space}+\z", "")


def words(text: Column | str) -> Column:
    """The longest runs of letters and numbers in the lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(r"[\p{L}\p{N}]+"), 0)
