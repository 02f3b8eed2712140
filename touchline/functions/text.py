"""Parse the text cells of delivered CSV lines into typed values.

Every parser is a JVM-side expression (regex gate + try-cast), so a malformed
cell becomes null instead of failing the job, and nothing leaves whole-stage
codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end with \z, as $ would also allow a line break after the text.
# Count cells: digits, optionally followed by ".0", after trimming blanks.
_COUNT_RE = r"^[0-9]+(\.0)?\z"
# Attendance: digits with optional "," thousands separators.
_ATTENDANCE_RE = r"^([0-9]{1,3}(,[0-9]{3})+|[0-9]+)\z"
# The three accepted date forms, day first.
_DMY4_RE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
_DMY2_RE = r"^[0-9]{2}/[0-9]{2}/[0-9]{2}\z"
_ISO_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Goal cells that mean "missing" rather than "unreadable".
MISSING_GOAL_TOKENS = ["NA", "N/A", "NaN", "nan", "null"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _non_digits(t: Column) -> Column:
    return F.translate(t, "0123456789", "")


def count_from_text(c: Column | str) -> Column:
    """Integer from a count cell such as '2', ' 2' or '2.0'; null otherwise.

    Checked with character translation rather than a regex: the text, less an
    optional trailing '.0', must be one or more digits.
    """
    t = F.trim(_col(c))
    body = F.when(t.endswith(".0"), t.substr(F.lit(1), F.length(t) - 2)).otherwise(t)
    ok = (F.length(body) > 0) & (_non_digits(body) == "")
    return F.when(ok, body.try_cast("int"))


def decimal_from_text(c: Column | str) -> Column:
    """Double from decimal text such as '2.50' or '.5'; null for anything else
    (signs, exponents, 'NaN', several dots)."""
    t = F.trim(_col(c))
    rest = _non_digits(t)
    ok = ((rest == "") | (rest == ".")) & (F.length(t) > F.length(rest))
    return F.when(ok, t.try_cast("double"))


def attendance_from_text(c: Column | str) -> Column:
    """Spectator count from text such as '23,456'; null otherwise."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_ATTENDANCE_RE), F.regexp_replace(t, ",", "").try_cast("bigint"))


def date_from_text(c: Column | str) -> Column:
    """Calendar date from 'dd/mm/yyyy', 'dd/mm/yy' (20yy) or 'yyyy-mm-dd'.

    Each form is gated by its own pattern, so a two-digit year is never read as
    a four-digit one; impossible days such as 31/02 give null.
    """
    t = _col(c)
    return (
        F.when(t.rlike(_DMY4_RE), F.try_to_date(t, "dd/MM/yyyy"))
        .when(
            t.rlike(_DMY2_RE),
            F.try_to_date(F.concat(F.substring(t, 1, 6), F.lit("20"), F.substring(t, 7, 2)), "dd/MM/yyyy"),
        )
        .when(t.rlike(_ISO_RE), F.try_to_date(t, "yyyy-MM-dd"))
    )


def is_bad_date_text(c: Column | str) -> Column:
    """True when date text is present and non-empty but not a date."""
    t = _col(c)
    return F.coalesce(t.isNotNull() & (t != "") & date_from_text(t).isNull(), F.lit(False))


def is_bad_goal_text(c: Column | str) -> Column:
    """True when goal text is present, not a missing-value token, and not a count."""
    t = F.trim(_col(c))
    return F.coalesce(
        t.isNotNull() & (t != "") & ~t.isin(*MISSING_GOAL_TOKENS) & ~t.rlike(_COUNT_RE),
        F.lit(False),
    )
