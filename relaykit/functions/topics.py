"""MQTT 3.1.1 topic filters: validation and matching as Spark expressions.

Topics and filters are split on '/' into levels that compare exactly (case,
spaces and Unicode form matter; empty levels are levels).  '+' matches exactly
one level, '#' (only as the whole last level) matches the parent level and any
number of further levels, and a filter that starts with a wildcard never matches
a topic that starts with '$'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_FILTER_BYTES = 65535


class InvalidTopicFilter(ValueError):
    """Raised when a topic filter breaks the MQTT filter rules."""


def filter_problem(text: str) -> str | None:
    """Reason a topic filter is invalid, or None when it is valid.

    Reasons, first that applies: 'empty', 'bad_char' (U+0000), 'too_long'
    (over 65535 UTF-8 bytes), 'wildcard_in_level', 'hash_not_last'.
    """
    if text == "":
        return "empty"
    if "\x00" in text:
        return "bad_char"
    if len(text.encode("utf-8", "surrogatepass")) > MAX_FILTER_BYTES:
        return "too_long"
    levels = text.split("/")
    for level in levels:
        if ("+" in level or "#" in level) and level not in ("+", "#"):
            return "wildcard_in_level"
    for level in levels[:-1]:
        if level == "#":
            return "hash_not_last"
    return None


def filter_problem_expr(text: Column) -> Column:
    """Column form of :func:`filter_problem`, for filter tables."""
    levels = F.split(text, "/", -1)
    bad_level = F.exists(levels, lambda lv: (F.contains(lv, F.lit("+")) | F.contains(lv, F.lit("#")))
                         & ~lv.isin("+", "#"))
    hash_inside = F.exists(F.slice(levels, 1, F.greatest(F.size(levels) - 1, F.lit(0))), lambda lv: lv == "#")
    return (F.when(F.length(text) == 0, F.lit("empty"))
            .when(F.contains(text, F.lit("\u0000")), F.lit("bad_char"))
            .when(F.octet_length(text) > MAX_FILTER_BYTES, F.lit("too_long"))
            .when(bad_level, F.lit("wildcard_in_level"))
            .when(hash_inside, F.lit("hash_not_last")))


def _java_regex_literal(text: str) -> str:
    # Escape every ASCII non-alphanumeric character; Java regex treats a
    # backslash before any non-letter as that literal character.
    return "".join("\\" + c if (c.isascii() and not c.isalnum()) else c for c in text)


def topic_matches(topic: Column, filter_text: str) -> Column:
    """Predicate: ``topic`` matches the (valid) literal MQTT filter ``filter_text``.

    Filters without '+' compile to equality and ``startswith`` so that the
    predicate reaches the Parquet scan; '+' needs an anchored regular expression.
    """
    problem = filter_problem(filter_text)
    if problem:
        raise InvalidTopicFilter(f"invalid topic filter {filter_text!r}: {problem}")
    levels = filter_text.split("/")
    has_hash = levels[-1] == "#"
    body = levels[:-1] if has_hash else levels
    if "+" not in body:
        if not body:
            cond = F.lit(True)
        else:
            prefix = "/".join(body)
            cond = topic == F.lit(prefix)
            if has_hash:
                cond = cond | topic.startswith(prefix + "/")
    else:
        parts = ["[^/]*" if lv == "+" else _java_regex_literal(lv) for lv in body]
        pattern = "/".join(parts)
        pattern = "(?s)^" + pattern + ("(/.*)?$" if has_hash else "$")
        cond = topic.rlike(pattern)
    if levels[0] in ("+", "#"):
        cond = cond & ~topic.startswith("$")
    return cond
