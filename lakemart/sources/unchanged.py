"""Leaving stored layers alone while their content stays the same."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.sources import fs


def fingerprint(rows: DataFrame) -> str:
    """Tells tables of different content apart: ignores the order of rows, but counts repeated ones.

    One aggregation adds up two 64-bit hashes of every row.  Nulls are hashed by
    their place as well, as a hash alone skips them.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns]
    places = [c.isNull() for c in columns]
    sums = [F.sum(F.xxhash64(F.lit(salt), *columns, *places).cast("decimal(20,0)")) for salt in (0, 1)]
    found = rows.agg(F.count(F.lit(1)), *sums).first()
    return ":".join([*map(str, found), *(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)])


class Unchanged:
    """Writes layers only if their content changed, and remembers what each was made from.

    ``root`` holds one small file per layer.  It is emptied before the layer is
    written and filled afterwards, so a layer whose writing failed is always
    written again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rewritten: dict[str, bool] = {}

    def keep(
        self, layer: str, rows: Callable[[], DataFrame], write: Callable[[], object], made_from: str | None = None
    ) -> str:
        """Write the layer if ``rows`` differ from those it holds; returns their fingerprint.

        ``made_from`` names everything the rows depend on.  While it stays the
        same, they are not even computed.
        """
        path = f"{self.root}/{layer}.json"
        known = json.loads(fs.read_text(self.spark, path) or "{}")
        self.rewritten[layer] = False
        if made_from is not None and known.get("made_from") == made_from:
            return known["content"]
        content = fingerprint(rows())
        if known.get("content") != content:
            fs.write_text(self.spark, path, "{}", overwrite=True)
            write()
            self.rewritten[layer] = True
        fs.write_text(self.spark, path, json.dumps({"content": content, "made_from": made_from}), overwrite=True)
        return content
