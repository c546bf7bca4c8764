"""Splitting a log message into its date text and its body.

A message is ``[<date>] <LEVEL> <trace>``. Only the first ``]`` splits: the date
text keeps its ``[`` and the body keeps its leading space, its level and any
trailing newline, so ``date_key + "]" + body`` is the message again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_bracket(message: Column) -> Column:
    """True when the message contains a ``]``, the only thing the splitter needs."""
    return F.instr(message, "]") > 0


def date_key_of(message: Column) -> Column:
    """Text before the first ``]`` (``[`` kept)."""
    return F.substring_index(message, "]", 1)


def body_of(message: Column) -> Column:
    """Text after the first ``]``, untrimmed; empty when the message ends there."""
    return F.substr(message, F.instr(message, "]") + 1)


def malformed_reason(message: Column) -> Column:
    """``'null'`` or ``'no_bracket'`` for a message the splitter cannot use, else null."""
    return F.when(message.isNull(), F.lit("null")).when(~has_bracket(message), F.lit("no_bracket"))


def first_line(text: Column) -> Column:
    """Text up to the first carriage return or line feed."""
    return F.regexp_extract(text, r"^([^\r\n]*)", 1)


def utf8_length(text: Column) -> Column:
    """Number of UTF-8 bytes of ``text``."""
    return F.octet_length(text).cast("bigint")


def fail_on_malformed(message: Column, seq: Column) -> Column:
    """A filter condition that is true for usable messages and fails the job on the first malformed one.

    As a filter it is evaluated for every row whatever columns are selected
    later, so no projection can prune the check away.
    """
    bad = message.isNull() | ~has_bracket(message)
    return F.when(bad, F.raise_error(F.concat(F.lit("malformed log message at seq "), seq.cast("string")))).otherwise(
        F.lit(True)
    )
