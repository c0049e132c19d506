"""Served cities and the children records of cable-TV devices, on hand-built rows."""

import json
from netcadastre.plans.reports import served_cities


def test_served_cities_merge_spellings_and_romanise(spark):
    names = ["  Київ ", "київ", "Київ", "Київ", None, "", "   ", "Харків", "харків",
             "Запоріжжя", "Згурівка", "Южне", "Яготин", "Біла Церква", "Ізмаїл",
             "Кам'янець-Подільський"]
    df = spark.createDataFrame([(n,) for n in names], "cubic_city string")
    got = {r["city"]: (r["city_eng"], r["buildings"]) for r in served_cities(df).collect()}
    assert got == {
        "Київ": ("Kyiv", 4),
        # a tie between spellings goes to the smaller one
        "Харків": ("Kharkiv", 2),
        "Запоріжжя": ("Zaporizhzhia", 1),
        "Згурівка": ("Zghurivka", 1),
        "Южне": ("Yuzhne", 1),
        "Яготин": ("Yahotyn", 1),
        "Біла Церква": ("Bila Tserkva", 1),
        "Ізмаїл": ("Izmail", 1),
        "Кам'янець-Подільський": ("Kamianets-Podilskyi", 1),
    }


def _smallest(rows):
    """Smallest tuple with nulls first in every field."""
    return min(rows, key=lambda t: tuple((v is not None, v or "") for v in t))


def brute_children(rows):
    out = {}
    for parent in {ou for _, _, ou, _ in rows if ou is not None}:
        kids = sorted((code for code, _, ou, _ in rows if ou == parent),
                      key=lambda c: (c is not None, c or ""))
        own = [(name, ou, link) for code, name, ou, link in rows if code == parent]
        name, grand, link = _smallest(own) if own else (None, None, None)
        out[parent] = {"id": parent, "name": name, "parent": grand, "archive_link": link,
                       "children": kids}
    return out
