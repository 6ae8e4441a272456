"""The single cleaning rules, composed in silver's order, give what ``clean`` gives."""

from __future__ import annotations

import os

from lakemart.operators.clean import (
    clean,
    drop_missing,
    exclude_like,
    exclude_values,
    keep_equal,
    land,
    project,
    typed,
)
from lakemart.operators.marts import row_count
from lakemart.plans.tables import raw_feed
from lakemart.spec import MONEY_UNIT, ROLLUP_LABELS


def test_rule_chain_equals_clean(spark, odd_dir):
    landed = land(raw_feed(spark, odd_dir))
    chained = typed(landed)
    chained = drop_missing(chained, ["FoodValue", "YearNum", "Country"])
    chained = exclude_values(chained, "Country", ROLLUP_LABELS)
    chained = keep_equal(chained, "UOM", MONEY_UNIT)
    fused = clean(landed)
    assert chained.exceptAll(fused).count() == 0 and fused.exceptAll(chained).count() == 0


def test_like_exclusion_projection_and_count(spark):
    df = spark.createDataFrame(
        [("OTHER WORLD AREAS", 1.0), ("World Bank", 2.0), ("CANADA", 3.0), (None, 4.0)], "Country string, v double"
    )
    kept = exclude_like(df, "Country", "%WORLD%")
    assert sorted(r.Country or "" for r in kept.collect()) == ["", "CANADA", "World Bank"]
    renamed = project(kept, {"Country": "Pais_Origen", "v": "Millones_USD"})
    assert renamed.columns == ["Pais_Origen", "Millones_USD"]
    assert row_count(renamed).first().Rows == 3
