"""Parsing issue numbers and keys out of URLs and file names, and building names back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackweave.constants import API_BASE, FILE_NUMBER_WIDTH


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_integer(text: Column) -> Column:
    """BIGINT of a text made only of ASCII digits; null otherwise or on overflow."""
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))


def number_from_html_url(url: Column | str) -> Column:
    """Issue number of a comment's web URL: 7th '/'-part, cut before the first '#'.

    ``https://host/owner/repo/issues/12#issuecomment-1`` gives 12; ``/pull/`` URLs
    work the same way; a URL with fewer parts or a non-integer part gives null.
    """
    part = F.split_part(_col(url), F.lit("/"), F.lit(7))
    cut = F.split_part(part, F.lit("#"), F.lit(1))
    return plain_integer(cut)


def number_from_comments_url(url: Column | str) -> Column:
    """Issue number of an API thread URL ``…/issues/<number>/comments``: the second-to-last part."""
    u = _col(url)
    parts = F.split(u, "/", -1)
    second_last = F.when(F.size(parts) >= 2, F.element_at(parts, -2))
    return plain_integer(second_last)


def file_stem(file_name: Column | str) -> Column:
    """File name without a final '.json'."""
    return F.regexp_replace(_col(file_name), r"\.json$", "")


def number_from_file_name(file_name: Column | str) -> Column:
    """All trailing digits of the file stem as BIGINT; null when the stem does not end in a digit."""
    digits = F.regexp_extract(file_stem(file_name), r"([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def key_text(file_name: Column | str) -> Column:
    """Text between the last '_' and the final '.json' (the whole stem without '_')."""
    stem = file_stem(file_name)
    return F.regexp_extract(stem, r"([^_]*)$", 1)


def cast_key(text: Column | str) -> Column:
    """Key text with outer white space removed, read as a signed decimal BIGINT."""
    t = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def padded_number(number: Column | str, width: int = FILE_NUMBER_WIDTH) -> Column:
    """Decimal number left-padded with zeros to at least ``width`` digits, never truncated."""
    return F.format_string(f"%0{width}d", _col(number))


def issue_file_name(number: Column | str) -> Column:
    return F.concat(F.lit("issue_detail_"), padded_number(number), F.lit(".json"))


def thread_file_name(number: Column | str) -> Column:
    return F.concat(F.lit("issue_comment_"), padded_number(number), F.lit(".json"))


def user_file_name(login: Column | str) -> Column:
    return F.concat(F.lit("user_detail_"), _col(login), F.lit(".json"))


def repo_api_url(owner: Column | str, name: Column | str, api_base: str = API_BASE) -> Column:
    return F.concat(F.lit(f"{api_base}/repos/"), _col(owner), F.lit("/"), _col(name))


def issue_detail_url(owner, name, number, api_base: str = API_BASE) -> Column:
    return F.concat(repo_api_url(owner, name, api_base), F.lit("/issues/"), _col(number).cast("string"))


def listing_url(owner, name, page: int = 1, api_base: str = API_BASE) -> Column:
    return F.concat(repo_api_url(owner, name, api_base),
                    F.lit(f"/issues?state=open&per_page=100&page={page}"))


def profile_url(login: Column | str, api_base: str = API_BASE) -> Column:
    return F.concat(F.lit(f"{api_base}/users/"), _col(login))
