"""Column expressions shared by staging, loading and analysis.

Every function returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange prefixes that keep their own name; anything else becomes OTHER.
KNOWN_EXCHANGES = ("NYSE", "NASDAQ")
OTHER_EXCHANGE = "OTHER"

# Separator between the fields hashed into an article's content id.
CONTENT_ID_SEPARATOR = "||"

# Separator between author names in the flattened author list.
AUTHOR_SEPARATOR = ", "

# Zone whose calendar date is a bar's trading day (bars close 16:00 New York).
MARKET_TIME_ZONE = "America/New_York"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_exchange(c: str | Column) -> Column:
    """NYSE* -> NYSE, NASDAQ* -> NASDAQ (case-sensitive); anything else, NULL included, -> OTHER."""
    c = _col(c)
    expr = F.lit(OTHER_EXCHANGE)
    for name in reversed(KNOWN_EXCHANGES):
        expr = F.when(c.startswith(name), F.lit(name)).otherwise(expr)
    return F.when(c.isNull(), F.lit(OTHER_EXCHANGE)).otherwise(expr)


def split_list(c: str | Column) -> Column:
    """Split a comma list, trimming spaces around each item and dropping empty items."""
    parts = F.transform(F.split(_col(c), ","), lambda x: F.trim(x))
    return F.filter(parts, lambda x: x != F.lit(""))


def content_id(*cols: str | Column) -> Column:
    """Lowercase hex SHA-256 of the non-NULL values joined by '||' (NULLs skipped)."""
    return F.sha2(F.concat_ws(CONTENT_ID_SEPARATOR, *[_col(c) for c in cols]), 256)


def article_id(time_published="time_published", title="title", url="url", summary="summary") -> Column:
    """Content id of an article: publish time, title, URL and summary, in that order."""
    return content_id(time_published, title, url, summary)


def join_authors(c: str | Column) -> Column:
    """Non-NULL author names joined by ', '; a NULL list gives ''."""
    return F.coalesce(F.concat_ws(AUTHOR_SEPARATOR, _col(c)), F.lit(""))


def date_to_key(c: str | Column) -> Column:
    """A date as the integer yyyyMMdd."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def key_to_date(c: str | Column) -> Column:
    """An integer yyyyMMdd day key (as made by ``date_to_key``) as a date."""
    c = _col(c)
    return F.make_date(F.floor(c / 10000).cast("int"), (F.floor(c / 100) % 100).cast("int"), (c % 100).cast("int"))


def publish_day(c: str | Column = "time_published") -> Column:
    """The first eight characters of a publish time as a date, NULL when not a valid date."""
    head = F.substring(_col(c), 1, 8)
    return F.when(head.rlike("^[0-9]{8}$"), F.try_to_date(head, "yyyyMMdd"))


def publish_day_key(c: str | Column = "time_published") -> Column:
    """The publish day as integer yyyyMMdd (see ``publish_day``)."""
    return date_to_key(publish_day(c))


def publish_timestamp(c: str | Column = "time_published") -> Column:
    """Full publish time as a timestamp without zone: yyyyMMdd'T'HHmmss or without seconds."""
    c = _col(c)
    return F.coalesce(
        F.when(F.length(c) == 15, F.try_to_timestamp(c, F.lit("yyyyMMdd'T'HHmmss"))),
        F.when(F.length(c) == 13, F.try_to_timestamp(c, F.lit("yyyyMMdd'T'HHmm"))),
    ).cast("timestamp_ntz")


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_millis_local(c: str | Column, tz: str = MARKET_TIME_ZONE) -> Column:
    """Epoch milliseconds as wall-clock time in ``tz`` (timestamp without zone).

    The milliseconds are added to a zone-less epoch and then converted from UTC,
    so the result does not depend on the session time zone.
    """
    utc_wall = F.timestamp_add("MILLISECOND", _col(c), _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def epoch_day_key(c: str | Column, tz: str = MARKET_TIME_ZONE, shift_days: int = 0) -> Column:
    """Epoch milliseconds to the integer yyyyMMdd of its date in ``tz``, shifted by ``shift_days``.

    ``tz="UTC", shift_days=-1`` gives the UTC date minus one day, a convention
    some loaders used for late-evening bars.
    """
    day = F.to_date(epoch_millis_local(c, tz))
    if shift_days:
        day = F.date_add(day, shift_days)
    return date_to_key(day)


def epoch_day(c: str | Column, tz: str = MARKET_TIME_ZONE) -> Column:
    """Epoch milliseconds to the calendar date in ``tz``."""
    return F.to_date(epoch_millis_local(c, tz))


def parse_number(c: str | Column) -> Column:
    """Text score to double after trimming spaces; empty or unparseable text gives NULL."""
    return F.trim(_col(c)).try_cast("double")


def default_measures(volume="volume", vwap="vwap", trades="num_transaction") -> list[Column]:
    """NULL volume, VWAP and trade count become 0; prices are left alone."""
    return [
        F.coalesce(_col(volume), F.lit(0.0)).alias("volume"),
        F.coalesce(_col(vwap), F.lit(0.0)).alias("vwap"),
        F.coalesce(_col(trades), F.lit(0).cast("bigint")).alias("num_transaction"),
    ]


def batch_partition(c: str | Column) -> list[Column]:
    """Zero-padded year, month and day strings of a date column."""
    c = _col(c)
    return [
        F.date_format(c, "yyyy").alias("year"),
        F.date_format(c, "MM").alias("month"),
        F.date_format(c, "dd").alias("day"),
    ]


def calendar_attributes(c: str | Column) -> list[Column]:
    """Day, month, year, quarter, ISO week, weekday (Sunday is 1) and English day name."""
    c = _col(c)
    return [
        F.dayofmonth(c).alias("day"),
        F.month(c).alias("month"),
        F.year(c).alias("year"),
        F.quarter(c).alias("quarter"),
        F.weekofyear(c).alias("week_of_year"),
        F.dayofweek(c).alias("day_of_week"),
        F.date_format(c, "EEEE").alias("day_name"),
    ]


def round_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Round half away from zero to ``decimal(precision, scale)``; NULL when it does not fit."""
    return F.round(_col(c).try_cast(f"decimal(38,{max(scale, 10)})"), scale).try_cast(
        f"decimal({precision},{scale})"
    )


def round_bigint(c: str | Column) -> Column:
    """Round half away from zero to a bigint; NULL when it does not fit."""
    return F.round(_col(c).try_cast("decimal(38,6)"), 0).try_cast("bigint")


def week_start(c: str | Column) -> Column:
    """The Monday of the ISO week holding a date."""
    return F.to_date(F.date_trunc("week", _col(c)))


def month_start(c: str | Column) -> Column:
    return F.trunc(_col(c), "month")


def quarter_start(c: str | Column) -> Column:
    return F.to_date(F.date_trunc("quarter", _col(c)))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(num, F.when(den != 0, den))


def midnight(c: str | Column) -> Column:
    """A date as a timestamp at local midnight."""
    return F.to_timestamp(_col(c))
