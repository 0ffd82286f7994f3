"""Scalar column expressions.

All are compositions of ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "line_amount", "money_to_double", "batch_date", "batch_table", "batch_run_ts",
    "epoch_millis", "epoch_millis_to_date", "days_since", "email_norm",
    "rating_bucket", "parse_review_date", "month_start", "run_stamp",
]

# Landing batch files are named <table>_DDMMYYYY.json.
BATCH_FILE_PATTERN = r"^(.*)_([0-9]{8})\.json$"


def line_amount(price: str | Column = "price", quantity: str | Column = "quantity") -> Column:
    """Exact decimal amount of an order line (price times quantity)."""
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return p * q


def money_to_double(c: Column) -> Column:
    """Money is summed as decimal and only the result turns into double."""
    return c.cast("double")


def batch_table(file_col: str | Column = "landing_file") -> Column:
    """Source table of a landing batch file: the file name up to its last '_'."""
    c = F.col(file_col) if isinstance(file_col, str) else file_col
    return F.regexp_extract(c, BATCH_FILE_PATTERN, 1)


def batch_date(file_col: str | Column = "landing_file") -> Column:
    """Date of a landing batch, from the DDMMYYYY in its file name."""
    c = F.col(file_col) if isinstance(file_col, str) else file_col
    # String slicing instead of a regex per row: this runs on every landed row.
    tail = F.substring_index(c, "_", -1)
    iso = F.concat_ws("-", F.substring(tail, 5, 4), F.substring(tail, 3, 2), F.substring(tail, 1, 2))
    shaped = (F.length(tail) == 13) & tail.endswith(".json") & c.contains("_")
    return F.when(shaped, iso).try_cast("date")


def batch_run_ts(date_col: Column, hour: int = 6) -> Column:
    """Run time of the refresh that applies a batch: ``hour``:00 UTC on its date."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("long") * 86400 + hour * 3600)


def epoch_millis(ts: str | Column) -> Column:
    """A timestamp as epoch milliseconds (truncated), the landing wire format."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(c.cast("timestamp"))


def epoch_millis_to_date(ms_text: str | Column) -> Column:
    """Text of epoch milliseconds to its UTC calendar date."""
    c = F.col(ms_text) if isinstance(ms_text, str) else ms_text
    return F.to_date(F.timestamp_millis(c.cast("long")))


def days_since(ts: str | Column, as_of: str) -> Column:
    """Calendar days from the UTC date of ``ts`` to the date ``as_of``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.datediff(F.to_date(F.lit(as_of)), F.to_date(c))


def email_norm(email: str | Column = "email") -> Column:
    """Email with surrounding blanks trimmed and lower-cased; empty becomes NULL."""
    c = F.col(email) if isinstance(email, str) else email
    n = F.lower(F.trim(c))
    return F.when(n != "", n)


def rating_bucket(rating: str | Column = "rating") -> Column:
    """'positive' for 4 and up, 'negative' below 3; 3 and NULL are neither."""
    c = F.col(rating) if isinstance(rating, str) else rating
    return F.when(c >= 4, "positive").when(c < 3, "negative")


def parse_review_date(text: str | Column = "review_date") -> Column:
    """Free-text review dates to dates; unknown or impossible values give NULL.

    Accepted after trimming: ``YYYY-MM-DD``, ``YYYY-MM-DDTHH:MM:SSZ`` and
    ``DD/MM/YYYY``.  Shapes are matched first so that parsing never raises.
    """
    c = F.trim(F.col(text) if isinstance(text, str) else text)
    iso_day = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    iso_ts = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$")
    dmy = c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$")
    return (F.when(iso_day, F.try_to_date(c, "yyyy-MM-dd"))
            .when(iso_ts, F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
            .when(dmy, F.try_to_date(c, "dd/MM/yyyy")))


def month_start(ts: str | Column) -> Column:
    """First day of the UTC month."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")


def run_stamp(ts: Column, fmt: str = "ddMMyyyy") -> Column:
    """The run clock as text: ``ddMMyyyy`` for batch names, ``yyyyMMdd`` for
    snapshots, ``yyyyMMddHHmmss`` for log files."""
    return F.date_format(ts, fmt)
