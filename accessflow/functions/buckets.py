"""Month buckets that turn a range condition on strings into an equi-join key.

Joining rides to ownership periods with ``from <= start <= until`` has only the
driver id as an equality. For an account with many periods every ride would be
compared with every period of that account. Adding a bucket to the join key cuts
that down: a ride goes to the bucket of its month and a period is repeated in
each month it spans. The exact condition is still applied after the join, so
buckets only prune candidates and never change the result.

For string comparison (by code point) the month is the 7-character prefix
``yyyy-MM``. A prefix is monotone: ``a <= b`` implies ``prefix(a) <= prefix(b)``.
A ride whose prefix is a month string ``m`` can therefore only match a period
whose bounds satisfy ``prefix(from) <= m <= prefix(until)``. Month strings sort
like the number ``yyyy * 100 + MM``, so those ``m`` are an interval of numbers,
found below by counting the month-shaped strings that sort below a bound. Rides
whose prefix is not a month (month 01 to 12) go to the catch-all bucket ``-1``,
which every period also joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER_BUCKET = -1

# Shape of a bucket key: D is any digit, other characters stand for themselves.
MONTH_SHAPE = "DDDD-DD"
_MONTH_RE = "^[0-9]{4}-(0[1-9]|1[0-2])$"


def _char(text: Column, index: int) -> Column:
    return F.substring(text, index + 1, 1)


def _digits_below(ch: Column) -> Column:
    """How many of the characters '0'..'9' sort strictly below ``ch``."""
    return (F.when(ch == "", 0)
            .when(ch < "0", 0)
            .when(ch > "9", 10)
            .otherwise(F.ascii(ch) - 48))


def _is_digit(ch: Column) -> Column:
    return (ch >= "0") & (ch <= "9") & (F.length(ch) == 1)


def shaped_strings_below(text: Column, shape: str = MONTH_SHAPE) -> Column:
    """Number of strings of ``shape`` that sort strictly below the prefix of ``text``.

    Walk the prefix: at a digit position every smaller digit adds all strings
    that complete it; at a fixed character a larger character adds all
    completions and ends the walk, as does any mismatch.
    """
    prefix = F.substring(text, 1, len(shape))
    total = F.lit(0)
    alive = F.lit(True)
    for i, kind in enumerate(shape):
        ch = _char(prefix, i)
        completions = 10 ** shape[i + 1:].count("D")
        if kind == "D":
            total = total + F.when(alive, _digits_below(ch) * completions).otherwise(0)
            alive = alive & _is_digit(ch)
        else:
            total = total + F.when(alive & (ch > kind), completions).otherwise(0)
            alive = alive & (ch == kind)
    return total


def shaped_strings_up_to(text: Column, shape: str = MONTH_SHAPE) -> Column:
    """Number of strings of ``shape`` that sort at or below the prefix of ``text``."""
    prefix = F.substring(text, 1, len(shape))
    exact = F.regexp_like(prefix, F.lit("^" + "".join("[0-9]" if k == "D" else k for k in shape) + "$"))
    return shaped_strings_below(text, shape) + F.when(exact, 1).otherwise(0)


def string_month_bucket(moment: Column) -> Column:
    """Bucket of a time string: ``yyyy*100+MM`` of a month prefix, ``-1`` otherwise, null for null."""
    prefix = F.substring(moment, 1, 7)
    number = F.substring(prefix, 1, 4).cast("int") * 100 + F.substring(prefix, 6, 2).cast("int")
    return (F.when(moment.isNull(), F.lit(None).cast("int"))
            .when(F.regexp_like(prefix, F.lit(_MONTH_RE)), number)
            .otherwise(F.lit(OTHER_BUCKET)))


def _first_month_at_or_after(rank: Column) -> Column:
    """Month index (``year*12 + month - 1``) of the first real month at or after a rank."""
    year, month = F.floor(rank / 100), F.pmod(rank, F.lit(100))
    return (F.when(month < 1, year * 12).when(month > 12, (year + 1) * 12)
            .otherwise(year * 12 + month - 1))


def _last_month_at_or_before(rank: Column) -> Column:
    """Month index of the last real month at or before a rank."""
    year, month = F.floor(rank / 100), F.pmod(rank, F.lit(100))
    return (F.when(month < 1, year * 12 - 1).when(month > 12, year * 12 + 11)
            .otherwise(year * 12 + month - 1))


def string_period_ranks(start: Column, end: Column) -> tuple[Column, Column]:
    """Ranks among month-shaped strings of the lowest and highest prefix a period covers."""
    return shaped_strings_below(start), shaped_strings_up_to(end) - 1


def date_month_bucket(day: Column) -> Column:
    """Bucket of a date: ``yyyy*100+MM`` (dates compare chronologically)."""
    return F.year(day) * 100 + F.month(day)


def date_period_ranks(start: Column, end: Column) -> tuple[Column, Column]:
    """Ranks ``yyyy*100+MM`` of the first and last month of a date period."""
    return date_month_bucket(start), F.when(start <= end, date_month_bucket(end)).otherwise(-1)


def month_span(rows: DataFrame, bucket: Column) -> tuple[int, int]:
    """First and last month index among the month buckets of ``rows``; (0, -1) if none."""
    # Few buckets are distinct, so each row only pays for its own bucket.
    found = rows.select(bucket.alias("bucket")).distinct()
    month = F.when(F.col("bucket") >= 0, F.floor(F.col("bucket") / 100) * 12 + F.col("bucket") % 100 - 1)
    first, last = found.agg(F.min(month), F.max(month)).first()
    return (0, -1) if first is None else (int(first), int(last))


def with_period_buckets(periods: DataFrame, ranks: tuple[Column, Column], name: str,
                        catch_all: bool, months: tuple[int, int]) -> DataFrame:
    """One row per period and month bucket it spans (plus ``-1`` when ``catch_all``).

    Ranks and month bounds are computed in successive projections, so every
    expression is evaluated once per period and stays small. The month indexes
    are exploded as a plain sequence and turned into bucket numbers afterwards.
    Only months within ``months`` (see ``month_span``) get rows, so a period that
    ends in the year 9999 takes no more of them than there are months to match.
    """
    low, high = ranks
    staged = (periods.withColumn("_low_rank", low).withColumn("_high_rank", high)
              .withColumn("_first_month", F.greatest(
                  _first_month_at_or_after(F.col("_low_rank")), F.lit(months[0])).cast("int"))
              .withColumn("_last_month", F.least(
                  _last_month_at_or_before(F.col("_high_rank")), F.lit(months[1])).cast("int")))
    first, last = F.col("_first_month"), F.col("_last_month")
    indexes = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    if catch_all:
        indexes = F.concat(F.array(F.lit(None).cast("int")), indexes)
    index = F.col("_month_index")
    bucket = F.when(index.isNull(), F.lit(OTHER_BUCKET)).otherwise(
        F.floor(index / 12).cast("int") * 100 + F.pmod(index, F.lit(12)) + 1)
    return (staged.select("*", F.explode(indexes).alias("_month_index"))
            .withColumn(name, bucket)
            .drop("_low_rank", "_high_rank", "_first_month", "_last_month", "_month_index"))
