"""Rider type codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw member_casual values and the membership code each maps to; anything else is 'unknown'.
MEMBER = "member"
CASUAL = "casual"
MEMBER_CODE = "Yes"
CASUAL_CODE = "No"
UNKNOWN = "unknown"


def recode_membership(member_casual: Column) -> Column:
    """'member' -> 'Yes', 'casual' -> 'No', anything else (NULL, other case, spaces) -> 'unknown'."""
    return (
        F.when(member_casual == MEMBER, MEMBER_CODE)
        .when(member_casual == CASUAL, CASUAL_CODE)
        .otherwise(UNKNOWN)
    )
