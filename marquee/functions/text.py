"""Text and date expressions used by cleaning, loading and the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored widths: titles, people and characters hold 255 code points,
# departments and jobs 100.
TITLE_WIDTH = 255
NAME_WIDTH = 255
CHARACTER_WIDTH = 255
DEPARTMENT_WIDTH = 100
JOB_WIDTH = 100


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs, case and form are kept."""
    return F.btrim(c, F.lit(" "))


def blank_to_null(c: Column) -> Column:
    """Trimmed text, with '' turned into NULL."""
    t = trim_spaces(c)
    return F.when(t != "", t)


def is_blank(c: Column) -> Column:
    """True when the text is NULL or empty after trimming spaces."""
    return F.coalesce(trim_spaces(c) == "", F.lit(True))


def person_name(c: Column) -> Column:
    """A person's identity in the analyses: the trimmed name, NULL when blank."""
    return blank_to_null(c)


def cut(c: Column, width: int) -> Column:
    """The first ``width`` code points of the text (Spark counts code points)."""
    return F.substring(c, 1, width)


def release_day(release_date: Column) -> Column:
    """The typed day of a text release date.

    A date counts only when its trimmed text has the exact form YYYY-MM-DD and
    names a real calendar day from year 1 on; anything else (a bare year, '',
    slashes, 2021-02-30, junk) gives NULL.
    """
    t = trim_spaces(release_date)
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.substring(t, 1, 4) != "0000"),
        F.try_to_date(t, "yyyy-MM-dd"),
    )
