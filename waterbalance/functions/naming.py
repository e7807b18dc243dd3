"""Codes and labels cut out of names, labels and file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waterbalance.functions._util import as_column


def country_from_name(name) -> Column:
    """Second ``', '``-separated piece of a station name, kept exactly.

    ``A, FR`` gives ``FR``, ``A, KS US`` gives ``KS US``, ``A, B, FR`` gives
    ``B``; a name without ``', '`` (or a null name) gives null.  Codes are
    opaque text: case and blanks are kept.
    """
    column = as_column(name)
    # Literal cuts rather than a per-row regex split: the first two pieces,
    # then the last of those.
    return F.when(F.instr(column, ", ") > 0,
                  F.substring_index(F.substring_index(column, ", ", 2), ", ", -1))


def period_start_label(label) -> Column:
    """Text of a half-month label before its first hyphen, untrimmed.

    ``Jul 16-31`` gives ``Jul 16``; a label without a hyphen gives itself.
    """
    return F.substring_index(as_column(label), "-", 1)


def file_name(path) -> Column:
    """Last path component."""
    return F.substring_index(as_column(path), "/", -1)


def prefix_batch(path) -> Column:
    """Ingest batch of a file: first letter of its file name and ``*``."""
    return F.concat(F.substring(file_name(path), 1, 1), F.lit("*"))


def snapshot_date(path) -> Column:
    """Download date of an archive path (the value after ``snapshot=``)."""
    text = F.regexp_extract(as_column(path), r"snapshot=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(text != "", text.try_cast("date"))
