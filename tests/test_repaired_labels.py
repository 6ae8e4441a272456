"""Damaged country labels against trying every character that may have been lost."""

from __future__ import annotations

from itertools import product

from lakemart.operators.origins import repaired_country_totals, repaired_labels
from lakemart.plans.tables import silver, table

LOST = [c for b in range(0x80, 0x100) if (c := bytes([b]).decode("cp1252", "ignore"))]


def countries_of(label: str, listed: set[str]) -> set[str]:
    parts = label.split("\ufffd")
    tried = ("".join(a + b for a, b in zip(parts, [*lost, ""])) for lost in product(LOST, repeat=len(parts) - 1))
    return {name for text in tried if (name := text.upper().strip()) in listed}


def _check(lines, origins):
    listed = {r.Country for r in origins.collect()}
    found = {r.Label: r.Country for r in repaired_labels(lines, origins).collect()}
    for label, country in found.items():
        names = countries_of(label, listed)
        assert country == (names.pop() if len(names) == 1 else label), repr(label)
    return found


def test_made_up_labels(spark):
    names = ["CÔTE D'IVOIRE", "PERU", "GROSSEN", "ÉA", "ÈA", "A (B)", "CURAÇAO", "É X"]
    origins = spark.createDataFrame([(n, n[:3]) for n in names], "Country string, IsoCode string")
    labels = ["C\ufffdTE D'IVOIRE", "PERU\u00a0", "PERU\t\ufffd", "\ufffdPERU", "GRO\ufffdEN", "\ufffdA", "A (B)\ufffd", "PER\ufffd"]
    labels += ["CURA\ufffdAO", "\ufffd\ufffd", "\ufffd X", "\ufffd \ufffd X", "NOWHERE", "PERU", "\ufffdX"]
    lines = spark.createDataFrame([(c, 1.0) for c in labels], "Country string, FoodValue double")
    found = _check(lines, origins)
    assert found["GRO\ufffdEN"] == "GROSSEN" and found["PERU\t\ufffd"] == "PERU" and found["\ufffdA"] == "\ufffdA"
    totals = {r.Country: r for r in repaired_country_totals(repaired_labels(lines, origins)).collect()}
    assert totals["PERU"].Labels == 4 and totals["PERU"].IsoCode == "PER" and totals["NOWHERE"].IsoCode is None
    assert sum(r.TotalValue_MillionUSD for r in totals.values()) == len(labels)


def test_labels_of_the_feed(spark, small_dir):
    _check(silver(spark, small_dir), table(spark, small_dir, "origin_countries"))
