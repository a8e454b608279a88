"""Mapping raw city and category texts to the directory and code list.

City names and ledger texts below are made up for the test.
"""

from __future__ import annotations

import unicodedata

from ledgerlens.operators import labels as L

DIRECTORY = [
    (1, "Umbérwick", "North", ["Umberwick"]),
    (2, "Seraholm", None, ["Serahol", "Sharedname"]),
    (3, "Dorun", "South", ["Sharedname"]),
    (4, "Plainton", "South", None),
]


def _directory(spark):
    return spark.createDataFrame(
        DIRECTORY, "city_id long, city string, state string, aliases array<string>"
    )


def test_location_label_map_laws(spark):
    decomposed = unicodedata.normalize("NFD", "Umbérwick")
    texts = [
        "Umbérwick", decomposed, "  UMBÉRWICK ", "umberwick", "Serahol", "Sharedname",
        "Nowhere", "plainton", None,
    ]
    raw = spark.createDataFrame([(t,) for t in texts] + [("Serahol",)], "location string")
    got = {r.location: (r.city_id, r.city, r.lines) for r in L.location_label_map(raw, _directory(spark)).collect()}
    assert None not in got
    assert got["Umbérwick"] == got[decomposed][:2] + (1,) == (1, "Umbérwick", 1)
    assert got["  UMBÉRWICK "][:2] == (1, "Umbérwick")
    assert got["umberwick"][:2] == (1, "Umbérwick")
    assert got["Serahol"] == (2, "Seraholm", 2)
    assert got["Sharedname"][:2] == (None, None)
    assert got["Nowhere"][:2] == (None, None)
    assert got["plainton"][:2] == (4, "Plainton")


def test_domain_label_variants(spark):
    raw = spark.createDataFrame(
        [(t,) for t in ["GROCERY", " grocery", "Fuel", "MISC", "", None, None]], "domain string"
    )
    codes = spark.createDataFrame([("GROCERY", "g"), ("FUEL", "f")], "domain string, title string")
    got = {r.domain: (r.clean_domain, r.known, r.lines) for r in L.domain_label_variants(raw, codes).collect()}
    assert got == {
        "GROCERY": ("GROCERY", True, 1), " grocery": ("GROCERY", True, 1), "Fuel": ("FUEL", True, 1),
        "MISC": ("MISC", False, 1), "": (None, False, 1), None: (None, False, 2),
    }
