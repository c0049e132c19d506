"""Telling the rows of a table apart, also where ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcadastre.session import staged

ROW = "document_row"


def numbered_rows(docs: DataFrame) -> DataFrame:
    """``docs`` written once with a number per row: the whole row in ``document``, its number in ``document_row``."""
    return staged(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"),
                              F.monotonically_increasing_id().alias(ROW)), "numbered-documents")


def free_name(docs: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``docs`` is called so."""
    taken = {c.lower() for c in docs.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def of_document(name: str) -> Column:
    return F.col("document").getField(name)


def without_rows(numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    """The original rows except those whose number is in ``dropped``.

    The numbers are written first, so that Spark knows their size before it
    decides whether texts have to be shuffled.
    """
    return numbered.join(staged(dropped, "dropped-rows"), ROW, "left_anti").select("document.*")
