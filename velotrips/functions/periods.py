"""Periods (year and month) of trip files and of run parameters."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period used for a file whose name holds no valid period token.
FALLBACK_YEAR = 2020
FALLBACK_MONTH = 1

# The first '_'-separated token made of exactly 6 or 4 ASCII digits: it starts the name or follows
# a '_', and ends the name or precedes a '_'.
_TOKEN = r"(?:^|_)([0-9]{6}|[0-9]{4})(?=_|$)"


def period_token(path: Column) -> Column:
    """The period token of a file name: after the last '/', before the first '.', the first
    '_'-separated token of only ASCII digits that is 6 or 4 long; '' when there is none.

    A regular-expression search (not a split and a lambda filter) keeps the expression inside
    whole-stage code generation.
    """
    base = F.substring_index(F.substring_index(path, "/", -1), ".", 1)
    return F.regexp_extract(base, _TOKEN, 1)


def period_code(path: Column) -> Column:
    """The period of a file name as one integer 1YYYYMM ('YYYY' alone counts as January); below
    1000000 when the name holds no token. The name is searched once; year, month and validity
    follow by arithmetic (``period_of_code``)."""
    token = period_token(path)
    return F.substring(F.concat(F.lit("1"), token, F.lit("01")), 1, 7).cast("int")


def period_of_code(code: Column) -> Column:
    """Struct(year, month, valid) of a period code; 2020-01 and not valid without a usable one."""
    month = code % 100
    valid = (code >= 1000000) & month.between(1, 12)
    year = (F.floor(code / 100) % 10000).cast("int")
    return F.struct(
        F.when(valid, year).otherwise(F.lit(FALLBACK_YEAR)).alias("year"),
        F.when(valid, month).otherwise(F.lit(FALLBACK_MONTH)).cast("int").alias("month"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def period_from_name(path: Column) -> Column:
    """Struct(year int, month int, valid boolean) of a file name by the token rule.

    Take the name after the last '/', cut it before the first '.', split it on '_'; the first token
    of only ASCII digits that is 6 long (YYYYMM) or 4 long (YYYY, month 1) names the period. With
    no such token, or a month outside 1..12, the period is 2020-01 and ``valid`` is false.
    """
    return period_of_code(period_code(path))


def archive_period(path: Column) -> Column:
    """Struct(year, month) from the leading six digits of an archive's file name."""
    digits = F.regexp_extract(F.substring_index(path, "/", -1), r"^([0-9]{6})", 1)
    return F.struct(
        F.when(digits != "", F.substring(digits, 1, 4).cast("int")).alias("year"),
        F.when(digits != "", F.substring(digits, 5, 2).cast("int")).alias("month"),
    )


def period_key(date: Column) -> Column:
    """'YYYYMM' text of a date."""
    return F.date_format(date, "yyyyMM")


def parse_period(text: str) -> tuple[int, int]:
    """Validate a 'YYYYMM' run parameter and return (year, month)."""
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{6}", text):
        raise ValueError(f"period must be six digits YYYYMM, got {text!r}")
    year, month = int(text[:4]), int(text[4:])
    if not 1 <= month <= 12:
        raise ValueError(f"period {text} names month {month}, outside 1..12")
    return year, month


def period_text(year: int, month: int) -> str:
    return f"{year:04d}{month:02d}"


def period_range(first: str, last: str) -> list[tuple[int, int]]:
    """All (year, month) from ``first`` to ``last`` inclusive, both 'YYYYMM'."""
    y, m = parse_period(first)
    last_y, last_m = parse_period(last)
    if (y, m) > (last_y, last_m):
        raise ValueError(f"first period {first} is after last period {last}")
    out = []
    while (y, m) <= (last_y, last_m):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
