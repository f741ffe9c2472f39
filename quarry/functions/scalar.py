"""Column expressions shared by the jobs. All are built-in Spark SQL, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device names grouped as desktop or mobile; 'Other/Unknown' is its own group.
PC_DEVICES = ["Mac Desktop", "Windows Desktop", "Desktop (Other)"]
MOBILE_DEVICES = ["iPhone", "Android Tablet", "iPad", "Android Phone", "SmartPhone (Other)"]
OTHER_DEVICES = ["Other/Unknown"]


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_text(c) -> Column:
    """Lower case only; spaces are kept."""
    return F.lower(col_(c))


def recode_language(c) -> Column:
    """Catalan signups are treated as English, as in the booking data."""
    c = col_(c)
    return F.when(c == "ca", F.lit("en")).otherwise(c)


def repair_age(c, ref_year: int = 2015, lo: float = 15, hi: float = 100) -> Column:
    """A value above 1900 is a birth year (ref_year - age); then ages outside
    [lo, hi] are unknown."""
    c = col_(c).cast("double")
    a = F.when(c > 1900, F.lit(float(ref_year)) - c).otherwise(c)
    return F.when((a < lo) | (a > hi), F.lit(None).cast("double")).otherwise(a)


def age_group(c, width: int = 5, top: int = 100) -> Column:
    """'L-H' five-year labels, '100+' from ``top`` on, NULL for NULL."""
    a = col_(c)
    low = (F.floor(a / width) * width).cast("int")
    label = F.concat_ws("-", low.cast("string"), (low + (width - 1)).cast("string"))
    return (F.when(a.isNull(), F.lit(None).cast("string"))
             .when(a >= top, F.lit(f"{top}+"))
             .otherwise(label))


def parse_compact_time(c) -> Column:
    """yyyyMMddHHmmss digits (as a number or text) to TIMESTAMP_NTZ; NULL when
    the digits are not a valid time."""
    s = F.lpad(col_(c).cast("string"), 14, "0")
    ok = ((F.length(col_(c).cast("string")) == 14) & s.rlike("^[0-9]{14}$")
          & (F.substring(s, 13, 2).cast("int") < 60))

    def part(start: int, n: int) -> Column:
        return F.substring(s, start, n).cast("int")

    ts = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2),
                                  part(9, 2), part(11, 2), part(13, 2).cast("decimal(16,6)"))
    return F.when(ok, ts)


def calendar_parts(c, name: str) -> list[Column]:
    """year_, month_, day_ and weekday_ (Monday = 0) of a date or timestamp."""
    d = F.to_date(col_(c))
    return [F.year(d).alias(f"year_{name}"), F.month(d).alias(f"month_{name}"),
            F.dayofmonth(d).alias(f"day_{name}"), F.weekday(d).alias(f"weekday_{name}")]


def device_group(c) -> Column:
    """'pc', 'mobile' or 'other' by exact device name; NULL for anything else."""
    c = col_(c)
    return (F.when(c.isin(PC_DEVICES), F.lit("pc"))
             .when(c.isin(MOBILE_DEVICES), F.lit("mobile"))
             .when(c.isin(OTHER_DEVICES), F.lit("other")))


def finite(c) -> Column:
    """True when a double is neither NULL, NaN nor infinite."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def null_if_not_finite(c) -> Column:
    c = col_(c)
    return F.when(finite(c), c)


def safe_div(a, b) -> Column:
    """a / b, NULL when b is 0 or NULL (ANSI mode would raise)."""
    return F.try_divide(col_(a), col_(b))


def hash_unit(*cols) -> Column:
    """A uniform number in [0, 1) from the md5 of the given columns.

    Depends only on the values, never on partitioning or row order, and is
    easy to recompute in any SQL engine (first 15 hex digits of md5).
    """
    text = F.concat_ws("|", *[col_(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("double") / float(16 ** 15)
