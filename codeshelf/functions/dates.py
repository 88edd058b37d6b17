"""Release-date rules derived from file names and folders, and cell-date parsing.

Every rule returns null when the name does not decode; the loaders turn a null into an
error naming the file before anything is parsed or written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from codeshelf.functions.text import col_

# Release months of the quarterly service-code workbooks, keyed by the name's month token.
HCPCS_MONTHS = {"JAN": 1, "APR": 4, "JUL": 7, "OCT": 10}

# First month of each pair-edit quarter folder (yyyyq1..q4). The pair-edit releases are
# dated January, March, June and September.
PTP_QUARTER_MONTHS = {"q1": 1, "q2": 3, "q3": 6, "q4": 9}

# Date layouts accepted in the unit-limit file names (first 10 characters of the fifth token).
MUE_NAME_DATE_FORMATS = ["M-d-yyyy", "yyyy-M-d"]

# Date layouts accepted in service-code date cells, in the order they are tried. Date-styled
# cells are decoded to ISO text, and numbers to their digits, before this list applies.
CELL_DATE_FORMATS = ["yyyyMMdd", "yyyy-MM-dd", "M/d/yyyy"]


def _year(text: Column, digits: int) -> Column:
    return F.when(text.rlike(f"^[0-9]{{{digits}}}$"), text.cast("int"))


def _make_date(year: Column, month: Column | int, day: Column | int) -> Column:
    month = F.lit(month) if isinstance(month, int) else month
    day = F.lit(day) if isinstance(day, int) else day
    return F.when((year >= 1) & month.isNotNull(), F.make_date(year, month, day))


def fiscal_year_end(stem: Column | str) -> Column:
    """30 September of the year in the stem's last four characters (end of the
    October-September code-set cycle)."""
    return _make_date(_year(F.right(col_(stem), F.lit(4)), 4), 9, 30)


def short_fiscal_year_end(stem: Column | str) -> Column:
    """30 September of 2000 plus the stem's last two characters."""
    yy = _year(F.right(col_(stem), F.lit(2)), 2)
    return _make_date(yy + F.lit(2000), 9, 30)


def _lookup(mapping: dict[str, int], key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def month_token_start(name: Column | str) -> Column:
    """First day of the month named by characters 10-12, in the year of characters 5-8."""
    name = col_(name)
    year = _year(F.substring(name, 5, 4), 4)
    month = _lookup(HCPCS_MONTHS, F.substring(name, 10, 3))
    return _make_date(year, month, 1)


def embedded_date(stem: Column | str) -> Column:
    """Date in the first ten characters of the fifth '_'-separated token of the stem."""
    token = F.substring(F.get(F.split(col_(stem), "_"), 4), 1, 10)
    return F.coalesce(*[F.try_to_date(token, f) for f in MUE_NAME_DATE_FORMATS])


def quarter_folder_start(folder: Column | str, months: dict[str, int] | None = None) -> Column:
    """Release date of a 'yyyyqN' folder: the first of the quarter's release month."""
    folder = col_(folder)
    year = F.when(folder.rlike("^[0-9]{4}q[1-4]$"), F.substring(folder, 1, 4).cast("int"))
    month = _lookup(months or PTP_QUARTER_MONTHS, F.substring(folder, 5, 2))
    return _make_date(year, month, 1)


def cell_date(raw: Column | str) -> Column:
    """Date from cell text in one of CELL_DATE_FORMATS; null when it does not parse."""
    raw = col_(raw)
    return F.coalesce(*[F.try_to_date(raw, f) for f in CELL_DATE_FORMATS])
