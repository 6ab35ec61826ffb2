"""Current line versions.

A line id (``sequencenumber``) can be delivered several times: exact
repeats, and adjustments with a later ``loaded_at``. The current line is
the version with the greatest ``loaded_at``.

The fold is a ``groupBy`` with ``max_by``, not a window: partial
aggregation collapses repeats of one id inside each input partition before
the shuffle, so an id delivered millions of times never lands whole in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimweave.schemas import CLAIM_KEY, LINE_ID

# Lines of one partition where lines are dealt by member: few enough for a task to sort them in memory.
PARTITION_LINES = 100_000


def current_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per line id: the delivered version with the latest ``loaded_at``.

    ``columns`` limits the carried columns (all by default); ``loaded_at``
    is always read to pick the version.
    """
    cols = [c for c in (columns or lines.columns) if c != LINE_ID]
    latest = lines.groupBy(LINE_ID).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("loaded_at")).alias("_v")
    )
    return latest.select(LINE_ID, *[F.col(f"_v.{c}").alias(c) for c in cols])


def deal(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` partitioned by ``key``, for a line table of ``rows`` rows.

    The number of partitions grows with the table, so that sorts within a
    partition stay in memory at any size. They are never fewer than other
    shuffles have, or a join would deal these rows again to match the other side.
    """
    if rows <= PARTITION_LINES:
        return df.repartition(key)
    return df.repartition(max(-(-rows // PARTITION_LINES), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), key)


def current_lines_by_member(lines: DataFrame, columns: list[str], claims: DataFrame | None = None) -> DataFrame:
    """The current lines (of ``claims``, by default of all), with all lines of a member in one partition.

    Jobs that fold wide lines into claims start from here: folds by claim and
    joins by member need no further shuffle, so the wide columns travel once.

    A later version may have moved a line to another claim. Line ids, claim
    keys and load times alone show which claims a line has left. Each of them
    gets a marker that replaces the line's versions there.
    """
    cols = [c for c in columns if c not in (LINE_ID, *CLAIM_KEY)]
    rows = lines.count()
    order = F.struct("loaded_at", "_left")
    held = deal(lines.select(LINE_ID, *CLAIM_KEY, "loaded_at"), LINE_ID, rows)
    held = held.groupBy(LINE_ID, *CLAIM_KEY).agg(F.max("loaded_at").alias("loaded_at"))
    newest_first = Window.partitionBy(LINE_ID).orderBy(F.desc("loaded_at"), *CLAIM_KEY)
    left = held.withColumn("_n", F.row_number().over(newest_first)).where("_n > 1").drop("_n")
    versions = lines.select(LINE_ID, *CLAIM_KEY, "loaded_at", F.struct(*cols).alias("_v"), F.lit(False).alias("_left"))
    versions = versions.unionByName(left.withColumn("_left", F.lit(True)), allowMissingColumns=True)
    if claims is not None:
        versions = versions.join(claims, CLAIM_KEY, "left_semi")
    chosen = rows if claims is None else 0  # lines of some claims are mostly few, and Spark merges small partitions
    latest = deal(versions, "member_id", chosen).groupBy(*CLAIM_KEY, LINE_ID).agg(
        F.max_by("_v", order).alias("_v"), F.max_by("_left", order).alias("_left"))
    return latest.where("not _left").select(LINE_ID, *CLAIM_KEY, *[F.col(f"_v.{c}").alias(c) for c in cols])


def line_spine(lines: DataFrame) -> DataFrame:
    """Every distinct line id; repeated and revised rows of a line give one row."""
    return lines.select(LINE_ID).distinct()
