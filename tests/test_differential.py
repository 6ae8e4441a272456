"""Every query that has DuckDB SQL stating its result, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from frames import diff, duck_for, duck_rows, spark_rows
from lakemart.plans import layers, quality, reports, tables


@pytest.mark.parametrize(
    "run,sql",
    [
        (layers.build_gold, layers.COUNTRY_MART_SQL),
        (reports.top_countries_per_year, reports.TOP_COUNTRIES_PER_YEAR_SQL),
        (quality.file_quality_report, quality.FILE_QUALITY_SQL),
    ],
)
def test_matches_duckdb_at_sf001(spark, medium_dir, run, sql):
    con = duck_for(medium_dir)
    cols, expected = duck_rows(con, sql)
    result = run(spark, medium_dir)
    assert diff(spark_rows(result), expected) == ""
