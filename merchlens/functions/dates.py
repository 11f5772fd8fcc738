"""Parsing of date text as it arrives in exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two layouts invoice exports use: ISO 'YYYY-MM-DD HH:MM:SS' and day-first 'DD/MM/YYYY HH:MM'.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DAY_FIRST_DATETIME = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"


def parse_datetime_text(text: Column | str) -> Column:
    """Read 'YYYY-MM-DD HH:MM:SS' or 'DD/MM/YYYY HH:MM' (seconds 0) as TIMESTAMP_NTZ.

    Surrounding blanks are ignored. Other text, impossible dates and NULL give NULL.
    The day-first form is rewritten to ISO text and both go through ``try_cast``, so the
    whole parse is one codegen-friendly expression.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    iso = (F.when(t.rlike(ISO_DATETIME), t)
           .when(t.rlike(DAY_FIRST_DATETIME),
                 F.regexp_replace(t, DAY_FIRST_DATETIME, "$3-$2-$1 $4:$5:00")))
    return iso.try_cast("timestamp_ntz")


def parse_datetime_strict(text: Column | str) -> Column:
    """As ``parse_datetime_text``, but a non-NULL text that cannot be read fails the job."""
    raw = F.col(text) if isinstance(text, str) else text
    parsed = parse_datetime_text(raw)
    return F.when(raw.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unreadable date text: '"), raw, F.lit("'")))
                  .cast("timestamp_ntz")).otherwise(parsed)
