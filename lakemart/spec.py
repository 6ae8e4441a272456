"""Where each layer lives and which values the cleaning rules use."""

from __future__ import annotations

from dataclasses import dataclass, field

# Roll-up labels the source puts in the Country column; they are totals over
# other rows, not countries, and silver drops them after normalisation.
ROLLUP_LABELS = ("WORLD", "WORLD (QUANTITY)", "REST OF WORLD")

# The unit of money rows; silver keeps only these.
MONEY_UNIT = "Million $"

# The unit of tonnage rows: thousand metric tons.
TONNAGE_UNIT = "1,000 mt"

# The report excludes every label containing this text (case-sensitive).
REPORT_EXCLUDE_PATTERN = "%WORLD%"


@dataclass(frozen=True)
class PipelineSpec:
    """Paths of every layer plus the catalog and cleaning parameters of one pipeline.

    ``under(root)`` lays the standard folders out below one root; any field can be
    overridden.  Paths may be local, HDFS or object-store URIs.
    """

    bronze: str
    silver: str
    gold_by_country: str
    gold_by_year_category: str
    gold_category_average: str
    country_export: str
    yearly_export: str
    documents: str
    quarantine: str
    published: str
    fingerprints: str
    database: str = "usda_food"
    table: str = "imports_by_country"
    database_location: str | None = None
    money_unit: str = MONEY_UNIT
    rollup_labels: tuple[str, ...] = ROLLUP_LABELS
    exclusions: dict[str, tuple[str, ...]] = field(default_factory=dict)
    report_exclude: str = REPORT_EXCLUDE_PATTERN
    top_k: int = 5
    document_key: str = "Country"
    table_properties: dict = field(default_factory=lambda: {"parquet.compression": "SNAPPY"})

    @classmethod
    def under(cls, root: str, **overrides) -> "PipelineSpec":
        root = root.rstrip("/")
        layout = dict(
            bronze=f"{root}/bronze/food_imports",
            silver=f"{root}/silver/food_imports",
            gold_by_country=f"{root}/gold/food_imports_by_country",
            gold_by_year_category=f"{root}/gold/food_imports_by_year_category",
            gold_category_average=f"{root}/gold/food_imports_category_average",
            country_export=f"{root}/exports/imports_by_country_csv",
            yearly_export=f"{root}/exports/imports_by_year_country_category_csv",
            documents=f"{root}/documents/imports_by_country",
            quarantine=f"{root}/silver/food_imports_quarantine",
            published=f"{root}/catalog/imports_by_country",
            fingerprints=f"{root}/catalog/fingerprints",
            database_location=f"{root}/catalog/usda_food.db",
        )
        layout.update(overrides)
        return cls(**layout)

    @property
    def qualified_table(self) -> str:
        return f"{self.database}.{self.table}"
