"""Column expressions for validating and transforming strings."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters allowed in a claim field under default and strict validation, respectively.
PLAIN_CHAR_PATTERN = "[a-zA-Z0-9 .-]"
ALPHANUMERIC_PATTERN = "[a-zA-Z0-9]"


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is null, empty or only spaces. Never returns null."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Return whether all of ``text`` matches. Unlike ``$``, this rejects a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def is_special(text: Column | str, allowed: str = PLAIN_CHAR_PATTERN) -> Column:
    """Return whether ``text`` contains a disallowed character.

    An anchored match on allowed characters is several times faster than searching for the others.
    """
    return ~is_full_match(text, f"{allowed}*+")


def has_special_chars(
    fields: Iterable[str], allowed: str = PLAIN_CHAR_PATTERN
) -> Column:
    """Return whether any non-null field contains a disallowed character. Never returns null."""
    return is_special(F.concat_ws("", *fields), allowed)


def special_fields(fields: Sequence[str], allowed: str = PLAIN_CHAR_PATTERN) -> Column:
    """Return the names of the fields that contain disallowed characters.

    Intended for the few rows flagged by ``has_special_chars``.
    """
    flagged_names = F.zip_with(
        F.array(*fields),
        F.lit(list(fields)),
        lambda value, name: F.when(is_special(value, allowed), name),
    )
    return F.array_compact(flagged_names)


def zero_pad(text: Column | str, width: int) -> Column:
    """Left-pad with zeros to at least ``width`` characters, without truncating longer strings."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def name_slug(name: Column | str, separator: str = "_") -> Column:
    """Lowercase a name and replace spaces and hyphens with ``separator`` (one char or empty)."""
    return F.translate(F.lower(F.coalesce(name, F.lit(""))), " -", separator * 2)


def path_component(name: Column) -> Column:
    """Sanitize a value for use as a file or directory name; distinct values stay distinct.

    Safe values are unchanged. A value that could cause path traversal, create a hidden file, be
    interpreted as a glob or exceed the length limit is replaced by its hash.
    """
    is_safe = is_full_match(name, r"(?![._])[^/:\\*?\[\]{}\p{Cntrl}]*") & (
        F.octet_length(name) <= 240
    )
    return F.when(is_safe, name).otherwise(F.concat(F.lit("%"), F.sha2(name, 256)))


def uri_decode(path: Column | str) -> Column:
    """Decode a percent-encoded file path reported by Spark."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def url_host(url: Column | str) -> Column:
    """Extract the host from a URL or connection string, without normalizing it."""
    return empty_to_null(F.substring_index(_host_and_port(url), ":", 1))


def url_port(url: Column | str) -> Column:
    digits = F.regexp_extract(_host_and_port(url), r"\A[^:]+:([0-9]{1,5})\z", 1)
    return empty_to_null(digits).cast("int")


def _host_and_port(url: Column | str) -> Column:
    return F.substring_index(F.regexp_extract(url, "://([^/?#]*)", 1), "@", -1)


def json_object(*fields: Column | str) -> Column:
    """Serialize ``fields`` as a JSON object, keeping null fields as explicit nulls."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
