"""Column expressions for award-spend text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name normalisation: first every ' AND ' is deleted, then each of these characters.
NAME_JOINER = " AND "
NAME_PUNCTUATION = "&., "

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Leading and trailing white space removed before parsing an amount.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"
# Amounts and their sums are kept in cents.
AMOUNT_TYPE = "decimal(28,2)"
TOTAL_TYPE = "decimal(28,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(name) -> Column:
    """Delete every ' AND ', then every '&', '.', ',' and ASCII space; case-sensitive."""
    name = _col(name)
    return F.translate(F.replace(name, F.lit(NAME_JOINER), F.lit("")), NAME_PUNCTUATION, "")


def parse_amount(text) -> Column:
    """Obligated amount in cents, rounded half away from zero; NULL when unreadable."""
    trimmed = F.regexp_replace(_col(text), EDGE_SPACE_PATTERN, "")
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast(AMOUNT_TYPE))


def amount_problem(text) -> Column:
    """'missing' for NULL or blank text, 'unparsable' for other unreadable text, else NULL."""
    trimmed = F.regexp_replace(_col(text), EDGE_SPACE_PATTERN, "")
    return (F.when(trimmed.isNull() | (trimmed == ""), F.lit("missing"))
            .when(~trimmed.rlike(DECIMAL_PATTERN) | trimmed.try_cast(AMOUNT_TYPE).isNull(),
                  F.lit("unparsable")))


def same_first_char(a, b) -> Column:
    """Both texts non-NULL and equal in their first character (two empty texts match)."""
    a, b = _col(a), _col(b)
    return a.isNotNull() & b.isNotNull() & (F.substring(a, 1, 1) == F.substring(b, 1, 1))
