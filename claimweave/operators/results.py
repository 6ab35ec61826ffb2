"""Turning claim-level classifier results back into line rows.

A result record lists a claim's line ids in ``medicalrecordnumber`` and
one packed item per id in each ``item*`` field. Unpacking pairs ids with
items by position; restoring joins the unpacked codes to the spine of all
line ids so that every line appears exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimweave.functions.columns import zip_items
from claimweave.schemas import LINE_ID, PACK_SEP

# Item lists are cut at this length by the classifier; longer claims are
# accepted when every list reaches it.
ITEM_CAP = 450

ID_FIELD = "medicalrecordnumber"
CODE_ITEMS = {
    "finalgroup": "itemfinalgroup",
    "finalgrouptype": "itemfinalgrouptype",
    "finalgroupcategory": "itemfinalgroupcategory",
}
ALIGNED_ITEMS = ["itemvisitid", "itemfinalgroup", "itemfinalgrouptype", "itemfinalgroupcategory", "itempackagingflag"]
UNRETURNED = "0"


def split_packed(c: Column) -> Column:
    """A packed field as an array, empty slots kept; null gives an empty array."""
    return F.coalesce(F.split(c, PACK_SEP, -1), F.array().cast("array<string>"))


def item_arrays(df: DataFrame, items: list[str] = ALIGNED_ITEMS) -> DataFrame:
    """Add the id list ``_ids`` and each item list ``_l_<field>`` as arrays.

    The lists are split once into their own columns, so the alignment check
    and the unpacking reuse them instead of splitting the text again.
    """
    once = F.struct(
        split_packed(F.col(ID_FIELD)).alias("_ids"),
        *[split_packed(F.col(c)).alias(f"_l_{c}") for c in items],
    )
    # a one-row generator keeps later filters from re-splitting the text
    return df.select("*", F.inline(F.array(once)))


def item_counts(df: DataFrame, items: list[str] = ALIGNED_ITEMS) -> DataFrame:
    """Add ``id_count`` and the number of slots of each item list."""
    arrays = item_arrays(df, items)
    return arrays.select(
        *df.columns,
        *[F.col(f"_l_{c}") for c in items],
        "_ids",
        F.size("_ids").alias("id_count"),
        *[F.size(f"_l_{c}").alias(f"_n_{c}") for c in items],
    )


def alignment_ok(items: list[str] = ALIGNED_ITEMS, cap: int = ITEM_CAP) -> Column:
    """True when every list has as many slots as there are ids, or when the
    ids and every list have at least ``cap`` slots."""
    lens = [F.col(f"_n_{c}") for c in items]
    n = F.col("id_count")
    equal = F.lit(True)
    long = n >= cap
    for length in lens:
        equal = equal & (length == n)
        long = long & (length >= cap)
    return equal | long


def check_alignment(records: DataFrame, cap: int = ITEM_CAP, strict: bool = False) -> DataFrame:
    """Records whose item lists do not line up with their ids.

    Returns ``patientid``, ``medicalrecordnumber``, ``id_count`` and the
    shortest and longest item list. With ``strict``, evaluating the result
    fails the job as soon as one such record exists.
    """
    counted = item_counts(records)
    lens = [F.col(f"_n_{c}") for c in ALIGNED_ITEMS]
    bad = counted.where(~alignment_ok(cap=cap)).select(
        "patientid",
        ID_FIELD,
        F.col("id_count").cast("int").alias("id_count"),
        F.least(*lens).cast("int").alias("shortest"),
        F.greatest(*lens).cast("int").alias("longest"),
    )
    if strict:
        fail = F.raise_error(F.concat(F.lit("misaligned classifier record for "), F.coalesce("patientid", F.lit("no patient"))))
        bad = bad.where(fail.cast("boolean"))  # a filter is evaluated whichever columns are read
    return bad


def aligned_items(records: DataFrame, cap: int = ITEM_CAP) -> DataFrame:
    """Records that pass the alignment check, with their lists as arrays."""
    counted = item_counts(records)
    return counted.where(alignment_ok(cap=cap))


def aligned_records(records: DataFrame, cap: int = ITEM_CAP) -> DataFrame:
    """Only the records that pass the alignment check."""
    return aligned_items(records, cap).select(*records.columns)


def unpack_records(records: DataFrame, items: dict[str, str] | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per record and id position; the id list sets the length.

    ``items`` maps output names to packed fields; an item missing at a
    position (shorter list) is null, longer lists are cut. ``record``,
    ``record_key``, ``patientid`` and the columns of ``carry`` ride along when present. Ids and items
    are zipped into one array of structs cut to the id count and exploded,
    so the work per record is linear in its length. Lists already split by
    ``item_arrays`` are reused.
    """
    if items is None:
        items = {**CODE_ITEMS, "visitid": "itemvisitid", "packagingflag": "itempackagingflag"}
    carry = [c for c in ("partition_id", "record", "record_key", "patientid", *carry) if c in records.columns]
    have = set(records.columns)

    def array_of(field: str) -> Column:
        return F.col(f"_l_{field}") if f"_l_{field}" in have else split_packed(F.col(field))

    ids = F.col("_ids") if "_ids" in have else split_packed(F.col(ID_FIELD))
    zipped = zip_items(ids.alias("_id"), *[array_of(src).alias(out) for out, src in items.items()])
    exploded = records.select(*carry, F.posexplode(zipped).alias("_pos", "_z"))
    return exploded.select(
        *carry,
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_z._id").try_cast("bigint").alias(LINE_ID),
        *[F.col(f"_z.{out}").alias(out) for out in items],
    )


def record_ranks(records: DataFrame) -> DataFrame:
    """Add ``record_key``: a number that orders records as their text does.

    The records are range-sorted by text once (one row per record, a
    distributed sort) and numbered with ``monotonically_increasing_id``,
    which grows with partition and position and so follows the sort.
    """
    return records.orderBy("record").withColumn("record_key", F.monotonically_increasing_id())


def winning_items(records: DataFrame, carry: tuple[str, ...] = (), ids: Column | None = None) -> DataFrame:
    """One row per listed line id: the codes of the record that counts for it.

    ``records`` are valid, aligned records (with their text). When several
    records list a line, the record whose text sorts first wins, then the
    earliest position. A code is null where the record's list ends before the
    line's position. Unpacked rows carry the record's rank, not its text,
    so a record of n lines adds n small rows to the shuffle rather than n
    copies of itself. ``carry`` adds columns of the record, and ``ids``
    optionally limits the unpacked line ids (a predicate on ``sequencenumber``).
    """
    codes = [*CODE_ITEMS, *carry]
    ranked = record_ranks(records).drop("record")
    unpacked = unpack_records(ranked, items=dict(CODE_ITEMS), carry=carry).where(F.col(LINE_ID).isNotNull())
    if ids is not None:
        unpacked = unpacked.where(ids)
    best = unpacked.groupBy(LINE_ID).agg(F.min_by(F.struct(*codes), F.struct("record_key", "position")).alias("_c"))
    return best.select(LINE_ID, *[F.col(f"_c.{c}").alias(c) for c in codes])


def restore_lines(spine: DataFrame, records: DataFrame, ids: Column | None = None) -> DataFrame:
    """Every spine line with the codes of the record that counts for it (see
    ``winning_items``); lines nobody returned get '0'.

    Result ids outside the spine are dropped by the left join from the spine,
    which keeps its integer id type.
    """
    joined = spine.join(winning_items(records, ids=ids), LINE_ID, "left")
    return joined.select(LINE_ID, *[F.coalesce(F.col(c), F.lit(UNRETURNED)).alias(c) for c in CODE_ITEMS])


def check_no_nulls(df: DataFrame, strict: bool = True) -> DataFrame:
    """Null count per column as rows ``(column_name, nulls)``.

    One pass with ``count_if`` per column, then ``unpivot``. With
    ``strict``, evaluating the result fails the job when any count is above 0.
    """
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    )
    long = counts.unpivot([], df.columns, "column_name", "nulls")
    if strict:
        fail = F.raise_error(F.concat(F.lit("null values in column "), F.col("column_name")))
        long = long.where(F.when(F.col("nulls") > 0, fail.cast("boolean")).otherwise(F.lit(True)))
    return long
