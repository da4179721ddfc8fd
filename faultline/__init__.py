"""faultline: data-incident analytics for a retail and logistics warehouse on Spark.

The package builds the warehouse (six source tables, five staging relations,
five marts), plants and repairs data incidents, gathers triage evidence,
measures the damage as row-set overlap with a clean reference and scores and
reports attempts at fixing the damage.  Every operator is a DataFrame
transformation that Catalyst plans; nothing in the core collects data on the
driver.
"""

from faultline.names import MART_NAMES, RAW_TABLES, STAGING_NAMES

__all__ = ["MART_NAMES", "RAW_TABLES", "STAGING_NAMES"]
