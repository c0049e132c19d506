"""Report dates as the exports write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
DOTTED_DATE = r"^(\d{2})\.(\d{2})\.(\d{4})$"


def report_day(text: Column) -> Column:
    """The day in ``YYYY-MM-DD`` or ``DD.MM.YYYY``, blanks around it ignored; null for any other text."""
    iso = F.regexp_replace(F.trim(text), DOTTED_DATE, "$3-$2-$1")
    return F.when(iso.rlike(ISO_DATE), iso).try_cast("date")
