"""lakemart: a PySpark library that turns a raw food-import feed into data marts.

The feed is landed as a bronze CSV copy, typed and cleaned into a silver Parquet
layer, aggregated into gold marts, and served as catalog tables, single-file
CSV extracts and document collections.  Every step is a DataFrame operator that
Catalyst plans; the library never creates, stops or reconfigures a session.
"""

from lakemart.spec import PipelineSpec

__all__ = ["PipelineSpec"]
