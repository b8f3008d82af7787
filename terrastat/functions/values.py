"""Column functions that read delivered text as numbers and normalise codes.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and are pushed through projections like any other column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number after trimming: optional sign, digits with an optional
# point (or only a fractional part), optional exponent. Anything else, such as
# Java float suffixes ("1.5d") or hexadecimal, is not a plain number.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Longest leading number of a text, after leading blanks.
LEADING_NUMBER = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)"

# Secrecy markers of the statistical office.
SECRET_MARKERS = ["nd", "s"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_comma_to_point(c: Column | str) -> Column:
    """Replace only the first comma by a point ('12,5' -> '12.5')."""
    return F.regexp_replace(_col(c), r"^([^,]*),", "$1.")


def normalised_number_text(c: Column | str) -> Column:
    """Trimmed text with its first comma made a point."""
    return first_comma_to_point(F.trim(_col(c)))


def parse_value(c: Column | str) -> Column:
    """Delivered value text -> double, or null when it is not a plain number.

    Blanks are trimmed and the first comma becomes a decimal point; secrecy
    markers, empty text, NaN and text tails such as '12 %' give null.
    """
    t = normalised_number_text(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def parse_leading_number(c: Column | str) -> Column:
    """Lenient reading: the longest number at the start of the text.

    '12,5 %' gives 12.5; a text without a leading number gives null.
    """
    t = first_comma_to_point(_col(c))
    return F.nullif(F.regexp_extract(t, LEADING_NUMBER, 1), F.lit("")).try_cast("double")


def value_problem(c: Column | str) -> Column:
    """Why a delivered value is not a plain number, or null when it is one.

    'null', 'empty', 'secret' (nd / s), 'nan' (any case) or 'text'.
    """
    raw = _col(c)
    t = F.trim(raw)
    low = F.lower(t)
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(t == "", F.lit("empty"))
        .when(low.isin(SECRET_MARKERS), F.lit("secret"))
        .when(low == "nan", F.lit("nan"))
        .when(~normalised_number_text(raw).rlike(PLAIN_NUMBER), F.lit("text"))
    )


def departement_of(code: Column | str) -> Column:
    """Département of a commune code: 3 characters overseas (97x, 98x), else 2."""
    g = _col(code)
    return F.when(g.startswith("97") | g.startswith("98"), F.substring(g, 1, 3)).otherwise(
        F.substring(g, 1, 2)
    )


# Accented lower-case letters of French labels and their plain letters, in the
# same order; curly apostrophes map to a straight one.
ACCENTED = "àâäáãåçéèêëíìîïñóòôöõúùûüýÿ’‘"
PLAIN = "aaaaaaceeeeiiiinooooouuuuyy''"


def fold_label(c: Column | str) -> Column:
    """Lower case, curly apostrophes straightened, accents removed.

    Handles both composed letters and decomposed ones (a letter followed by a
    combining mark), so NFD-delivered labels fold to the same text.
    """
    low = F.lower(_col(c))
    no_marks = F.regexp_replace(low, r"\p{M}+", "")
    return F.translate(no_marks, ACCENTED, PLAIN)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_instant(text: str) -> Column:
    """Timestamp literal read as UTC ('2023-01-01 00:00:00'), whatever the
    session time zone."""
    moment = dt.datetime.fromisoformat(text)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(round(moment.timestamp() * 1_000_000))))


def format_fr(c: Column | str, decimals: int = 0) -> Column:
    """Number with French digit grouping: 12345.6 -> '12 346' (0 decimals)."""
    text = F.format_number(_col(c), decimals)
    return F.translate(text, ",.", " ,")
