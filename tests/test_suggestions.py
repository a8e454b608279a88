"""City suggestions against a comparison of every text with every name.  Cities and
texts are made up for the test."""

from __future__ import annotations

import os
import re
import unicodedata

from ledgerlens.operators.suggestions import city_suggestions
from ledgerlens.plans.labels import city_text_suggestions, location_label_map

CITIES = [
    (1, "Ravenport", ["Ravenprt", "Raven Port"]),
    (2, "São Vale", None),
    (3, "Ely", []),
    (4, "Elm", None),
    (5, "New Harbour Town", [None, "N.H. Town"]),
    (6, "Ravenpost", []),
    (7, "--", None),
]


def _words(text):
    form = unicodedata.normalize("NFC", text).strip(" \t\n\r\f\x0b").lower()
    found, word = [], ""
    for letter in form + " ":
        if unicodedata.category(letter)[0] in "LM" or unicodedata.category(letter) == "Nd":
            word += letter
        elif word:
            found.append(word)
            word = ""
    return found


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _expected(text, cities):
    words, best = _words(text), {}
    for city_id, city, aliases in cities:
        for name in [city, *[alias for alias in aliases or [] if alias]]:
            parts = _words(name)
            whole = " ".join(parts)
            for start in range(len(words) - len(parts) + 1) if parts else ():
                run = " ".join(words[start : start + len(parts)])
                if abs(len(run) - len(whole)) <= len(whole) // 5:
                    distance = _distance(run, whole)
                    if distance <= len(whole) // 5:
                        best[city_id, city] = min(best.get((city_id, city), distance), distance)
    nearest = min(best.values(), default=None)
    return {(text, *city, d) for city, d in best.items() if d == nearest} or {(text, None, None, None)}


def test_suggestions_for_made_up_texts(spark):
    texts = [
        "12 Ravenport Road", "RAVENPORT", "rvenprt", "Ravenpo", "Ravenpoxt", "São-Vale 7", "sao vale", "sao  vael",
        "Ely", "Elk", "elm street, ely", "new harbor town", "new harbour", "", "...", "-- --", "n h town", "x" * 400,
    ]
    directory = spark.createDataFrame(CITIES, "city_id long, city string, aliases array<string>")
    table = spark.createDataFrame([(text, 3) for text in texts], "location string, lines long")
    found = city_suggestions(table, directory).select("location", "city_id", "city", "distance").collect()
    want = set().union(*[_expected(text, CITIES) for text in texts])
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)
    assert city_suggestions(table, directory.limit(0)).where("city_id IS NULL AND lines = 3").count() == len(texts)


def test_suggestions_for_ledger_texts(spark, data_root):
    folder = os.path.join(data_root, "odd")
    cities = [tuple(r) for r in spark.read.parquet(f"{folder}/city_directory.parquet").select("city_id", "city", "aliases").collect()]
    texts = {r.location: r.lines for r in location_label_map(spark, folder).collect() if r.city_id is None}
    found = city_text_suggestions(spark, folder).collect()
    assert {r.location: r.lines for r in found} == texts
    want = set().union(*[_expected(text, cities) for text in texts])
    assert sorted((tuple(r)[:4] for r in found), key=repr) == sorted(want, key=repr)
    assert any(re.search(r"\d", r.location) and r.city for r in found)
