"""Column expressions shared by the analyses.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default loyalty programme: 10 points per dollar, doubled for bonus items and
# during the first week after joining.
DEFAULT_BONUS_ITEMS = ("sushi",)
DEFAULT_RATE = 10
DEFAULT_MULTIPLIER = 2
DEFAULT_PROMO_DAYS = 7

POINTS_TYPE = "decimal(15,2)"
TOTAL_POINTS_TYPE = "decimal(25,2)"
AMOUNT_TYPE = "decimal(22,2)"

# A well-formed customer code: "CU" followed by ten ASCII digits.
CUSTOMER_CODE_PATTERN = "^CU[0-9]{10}$"
CUSTOMER_CODE_LENGTH = 12

_MICROS_PER_DAY = 86_400_000_000


def is_bonus_item(product_name: Column, bonus_items: Sequence[str]) -> Column:
    """True when the name equals one of ``bonus_items`` exactly; never NULL."""
    if not bonus_items:
        return F.lit(False)
    return F.coalesce(product_name.isin(list(bonus_items)), F.lit(False))


def scaled_amount(amount: Column, factor: Column | int, out_type: str) -> Column:
    """``amount * factor`` as an exact decimal of ``out_type``."""
    return (amount * (factor if isinstance(factor, Column) else F.lit(factor))).cast(out_type)


def purchase_points(
    price: Column,
    product_name: Column,
    bonus_items: Sequence[str] = DEFAULT_BONUS_ITEMS,
    rate: int = DEFAULT_RATE,
    multiplier: int = DEFAULT_MULTIPLIER,
) -> Column:
    """Points one purchase earns: ``price * rate``, times ``multiplier`` on a bonus item."""
    factor = F.when(is_bonus_item(product_name, bonus_items), F.lit(rate * multiplier)).otherwise(
        F.lit(rate)
    )
    return scaled_amount(price, factor, POINTS_TYPE)


def month_start(day: Column) -> Column:
    """First day of the calendar month of ``day``."""
    return F.trunc(day, "month")


def month_index(day: Column) -> Column:
    """Months since year 0, so that differences count calendar months."""
    return F.year(day) * 12 + F.month(day)


def membership_flag(order_date: Column, join_date: Column) -> Column:
    """'Y' from the join day on, otherwise 'N'; unknown comparisons give 'N'."""
    return F.when(order_date >= join_date, F.lit("Y")).otherwise(F.lit("N"))


def utc_midnight(day: Column, plus_days: int = 0) -> Column:
    """00:00 UTC of ``day + plus_days`` as a timestamp, whatever the session time zone."""
    return F.timestamp_seconds((F.unix_date(day) + F.lit(plus_days)).cast("long") * F.lit(86_400))


def utc_date(moment: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(_MICROS_PER_DAY)).cast("int"))


def arrived_late(order_date: Column, loaded_at: Column, lateness_days: int) -> Column:
    """True when a row reached the feed at or after 00:00 UTC of ``order_date + lateness_days``."""
    return order_date.isNotNull() & (loaded_at >= utc_midnight(order_date, lateness_days))


def delay_days(order_date: Column, loaded_at: Column) -> Column:
    """Whole days from 00:00 UTC of ``order_date`` to ``loaded_at``, rounded down."""
    micros = F.unix_micros(loaded_at) - F.unix_date(order_date).cast("long") * F.lit(_MICROS_PER_DAY)
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")


def is_standard_customer_code(customer_id: Column) -> Column:
    """True for a code that is exactly 'CU' and ten ASCII digits."""
    return (F.length(customer_id) == CUSTOMER_CODE_LENGTH) & customer_id.rlike(
        CUSTOMER_CODE_PATTERN
    )


def standard_customer_code(customer_id: Column) -> Column:
    """The code without white space at its ends and in upper case, or NULL if that isn't standard."""
    tidy = F.upper(F.btrim(customer_id, F.lit(" \t\n\r")))
    return F.when(is_standard_customer_code(tidy), tidy)


def normalized_change_type(change_type: Column) -> Column:
    """'upsert' or 'delete' ignoring case and surrounding white space, else NULL."""
    kind = F.lower(F.regexp_replace(change_type, r"^\s+|\s+$", ""))
    return F.when(kind.isin("upsert", "delete"), kind)
