"""Readable labels for group, type and category codes.

The label lookups are small fixed tables (hundreds of rows). They are
joined without hints; the planner broadcasts them after checking their
size against ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Label of a code combination the lookups do not know, and its service line.
MISSING_LABEL = "Claim could not be processed"
MISSING_SERVICE_LINE = "0"

CODE_COLUMNS = ["finalgroup", "finalgrouptype", "finalgroupcategory"]
LABEL_COLUMNS = [
    "group_description",
    "group_service_line",
    "type_description",
    "category_description",
]


def describe_codes(df: DataFrame, lookups: dict[str, DataFrame], enabled: bool = True) -> DataFrame:
    """Add the four labels to rows carrying the three code columns.

    The group label and service line match on all three codes, so a known
    group reported with another type or category is labelled as missing;
    type and category labels match on their code alone. Missing labels get
    ``MISSING_LABEL`` and a missing service line ``MISSING_SERVICE_LINE``.
    Returns ``df`` unchanged when ``enabled`` is false.
    """
    if not enabled:
        return df
    groups = lookups["groups"].select(*CODE_COLUMNS, "group_description", "group_service_line")
    out = (
        df.join(groups, CODE_COLUMNS, "left")
        .join(lookups["types"], "finalgrouptype", "left")
        .join(lookups["categories"], "finalgroupcategory", "left")
    )
    fills = {
        "group_description": MISSING_LABEL,
        "group_service_line": MISSING_SERVICE_LINE,
        "type_description": MISSING_LABEL,
        "category_description": MISSING_LABEL,
    }
    keep = [c for c in df.columns]
    return out.select(
        *keep, *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in fills.items()]
    )


def group_catalog(lookups: dict[str, DataFrame]) -> DataFrame:
    """Every group with its type and category labels (null when unmatched)."""
    return (
        lookups["groups"]
        .join(lookups["types"], "finalgrouptype", "left")
        .join(lookups["categories"], "finalgroupcategory", "left")
        .select(
            "finalgroup",
            "group_description",
            "finalgrouptype",
            "finalgroupcategory",
            "group_service_line",
            "type_description",
            "category_description",
        )
    )
