"""Input formats of typed values: ids, months, counts, dates, actions, confirmations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.text import full_match

ORDER_ID_RE = "[A-Za-z0-9]{8}"
MONTH_RE = "[0-9]{4}-[0-9]{2}"
ISO_DATE_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
LOOSE_DATE_RE = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
INT_RE = "[+-]?[0-9]+"
# A decimal with at most two places (sign optional, digits on at least one side).
MONEY_RE = "[+-]?(?:[0-9]+(?:\\.[0-9]{0,2})?|\\.[0-9]{1,2})"
# Words that confirm a shipment, compared ignoring case.
CONFIRM_WORDS = ["y", "yes"]
# Alteration actions, compared ignoring case.
ACTIONS = ["add", "remove"]


def is_order_id(col: Column) -> Column:
    return F.coalesce(full_match(col, ORDER_ID_RE), F.lit(False))


def is_month(col: Column) -> Column:
    return F.coalesce(full_match(col, MONTH_RE), F.lit(False))


def positive_int(col: Column) -> Column:
    """The text as an integer from 1 to 2147483647 after trimming blanks, else NULL."""
    t = F.trim(col)
    n = F.when(full_match(t, INT_RE), t.try_cast("int"))
    return F.when(n >= 1, n)


def iso_date(col: Column) -> Column:
    """A real date written exactly yyyy-MM-dd, else NULL."""
    return F.when(full_match(col, ISO_DATE_RE), F.try_to_date(col, "yyyy-MM-dd"))


def loose_date(col: Column) -> Column:
    """A real date written yyyy-M-d (one or two digit month and day), else NULL."""
    return F.when(full_match(col, LOOSE_DATE_RE), F.try_to_date(col, "yyyy-M-d"))


def money(col: Column) -> Column:
    """A decimal of at most two places as decimal(18,2), else NULL."""
    return F.when(full_match(col, MONEY_RE), col.try_cast("decimal(18,2)"))


def whole_count(col: Column) -> Column:
    """A whole number as bigint, else NULL."""
    return F.when(full_match(col, INT_RE), col.try_cast("bigint"))


def is_action(col: Column) -> Column:
    return F.coalesce(F.lower(col).isin(*ACTIONS), F.lit(False))


def is_confirmation(col: Column) -> Column:
    return F.coalesce(F.lower(col).isin(*CONFIRM_WORDS), F.lit(False))
