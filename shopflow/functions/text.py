"""Text expressions: search tokens and phone masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token per Han character; otherwise a maximal run of letters and digits.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"

# A masked phone keeps its first four characters followed by seven stars.
PHONE_MASK = "*******"


def tokens(text: Column) -> Column:
    """Search tokens of ``text`` in order, runs of non-Han letters lower-cased."""
    found = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
    return F.transform(found, lambda t: F.lower(t))


def keyword_tokens(keyword: Column) -> Column:
    """Distinct tokens of a search keyword; empty for a NULL keyword."""
    return F.coalesce(F.array_distinct(tokens(keyword)), F.array().cast("array<string>"))


def mask_phone(tel: Column) -> Column:
    """First four characters plus exactly seven '*', whatever the length; NULL stays NULL."""
    return F.concat(F.substring(tel, 1, 4), F.lit(PHONE_MASK))
