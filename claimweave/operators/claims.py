"""Folding current lines into claims.

A claim is all current lines sharing ``(member_id, claimid)``. Its *first*
line is the one with the lowest line id, and "first" values come from that
line even when they are null.

Every fold here is one ``groupBy`` on the claim key. Aggregates that pick
the first line use ``min_by`` over a struct, which is computed partially on
the map side, so a claim with millions of lines is reduced before the
shuffle instead of being gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimweave.functions import columns as C
from claimweave.schemas import CLAIM_KEY, LINE_ID, PACK_SEP

HEADER_FIRST = ["providerid", "billtype", "dischargestatus", "providerzip", "svc_line"]

# Line columns each fold reads; jobs pass them on so that only these
# columns travel through the current-version aggregation.
HEADER_COLUMNS = CLAIM_KEY + HEADER_FIRST + ["claim_fromdate", "claim_todate", "mr_paid", "operating_prv_id"]
CODE_COLUMNS = (
    CLAIM_KEY + [f"icddiag{i}" for i in range(1, 13)] + [f"poa{i}" for i in range(1, 13)] + ["icdversion"]
)
PACKED_COLUMNS = CLAIM_KEY + [
    "hcpcs", "modifier", "modifier2", "revcode", "units", "paid", "fromdate", "svc_line", "allowed",
    "patientpay", "pos",
]
RECORD_COLUMNS = list(dict.fromkeys(PACKED_COLUMNS + HEADER_COLUMNS + CODE_COLUMNS))
LAYOUT_CHECK_COLUMNS = CLAIM_KEY + [
    "hcpcs", "modifier", "modifier2", "revcode", "pos", "providerid", "providerzip", "operating_prv_id",
] + [f"icddiag{i}" for i in range(1, 13)]


def fold_claims(
    df: DataFrame, first: list[str] | tuple[str, ...] = (), **aggregates: Column
) -> DataFrame:
    """One row per claim with first-line values and named aggregates.

    ``first`` names line columns to take from the lowest line id, nulls
    included; ``aggregates`` maps output names to aggregate expressions.
    """
    exprs = []
    if first:
        exprs.append(
            F.min_by(F.struct(*[F.col(c) for c in first]), F.col(LINE_ID)).alias("_first")
        )
    exprs += [e.alias(name) for name, e in aggregates.items()]
    folded = df.groupBy(*CLAIM_KEY).agg(*exprs)
    return folded.select(
        *CLAIM_KEY, *[F.col(f"_first.{c}").alias(c) for c in first], *aggregates.keys()
    )


def claim_header(lines: DataFrame) -> DataFrame:
    """Header values of each claim: first-line codes, date span, totals, physician."""
    folded = fold_claims(
        lines,
        first=HEADER_FIRST,
        admitdate=F.min("claim_fromdate"),
        dischargedate=F.max("claim_todate"),
        totalcharges=F.sum("mr_paid"),
        operatingphysician=F.max("operating_prv_id"),
    )
    return folded.select(
        *CLAIM_KEY,
        F.col("providerid").alias("nationalprovideridentifier"),
        "admitdate",
        "dischargedate",
        F.col("billtype").alias("typeofbill"),
        "dischargestatus",
        "totalcharges",
        "operatingphysician",
        F.col("providerzip").alias("providerzipcode"),
        "svc_line",
    )


def first_line_codes(lines: DataFrame) -> DataFrame:
    """The first line's diagnosis, POA and ICD-version columns, one row per claim."""
    diag = C.numbered_columns(lines, "icddiag")
    poa = C.numbered_columns(lines, "poa")
    if not diag or not poa:
        raise ValueError("claim lines need icddiag1.. and poa1.. columns")
    return fold_claims(lines, first=diag + poa + ["icdversion"])


def diagnosis_fields(codes: DataFrame) -> dict[str, Column]:
    """Principal diagnosis and the ';'-joined secondary ones (nulls dropped)."""
    family = C.column_family(codes, "icddiag")
    return {
        "principaldiagnosis": F.get(family, 0),
        "secondarydiagnosis": C.join_skipping_nulls(F.slice(family, 2, 10_000)),
    }


def poa_fields(codes: DataFrame) -> dict[str, Column]:
    """Principal POA and the ';'-joined secondary ones, each slot normalized."""
    family = F.transform(C.column_family(codes, "poa"), C.normalize_poa)
    return {
        "principaldiagnosispoa": F.get(family, 0),
        "secondarydiagnosispoa": F.array_join(F.slice(family, 2, 10_000), PACK_SEP),
    }


def claim_diagnoses(lines: DataFrame) -> DataFrame:
    codes = first_line_codes(lines)
    return codes.select(*CLAIM_KEY, *[c.alias(n) for n, c in diagnosis_fields(codes).items()])


def claim_poa(lines: DataFrame) -> DataFrame:
    codes = first_line_codes(lines)
    return codes.select(*CLAIM_KEY, *[c.alias(n) for n, c in poa_fields(codes).items()])


def icd_qualifier(lines: DataFrame) -> DataFrame:
    folded = fold_claims(lines, first=["icdversion"])
    return folded.select(*CLAIM_KEY, C.icd_qualifier(F.col("icdversion")).alias("icdversionqualifier"))


def distinct_members(members: DataFrame) -> DataFrame:
    """Member attributes with exact repeated rows collapsed.

    The member table promises that rows sharing a ``member_id`` are copies,
    so one row per id is kept; ``max_by`` picks deterministically if that
    promise is ever broken.
    """
    return members.groupBy("member_id").agg(
        F.max_by(F.struct("gender", "dob"), F.struct("gender", "dob")).alias("_m")
    ).select("member_id", F.col("_m.gender").alias("sex"), F.col("_m.dob").alias("birthdate"))


def member_age(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Claims with the member's sex, birth date and age at admission.

    Claims of unknown members are kept with nulls (left join).
    """
    claims = fold_claims(lines, admitdate=F.min("claim_fromdate"))
    joined = claims.join(distinct_members(members), "member_id", "left")
    return joined.select(
        *CLAIM_KEY,
        "admitdate",
        "sex",
        "birthdate",
        C.age_in_years(F.col("admitdate"), F.col("birthdate")).alias("ageinyears"),
    )


# Packed line fields of the claim layout: output name -> value per line.
def packed_line_values() -> dict[str, Column]:
    return {
        "medicalrecordnumber": F.col(LINE_ID).cast("string"),
        "procedurehcpcs": C.procedure_code(F.col("hcpcs")),
        "itemmodifier1": F.col("modifier"),
        "itemmodifier2": F.col("modifier2"),
        "itemrevenuecode": F.col("revcode"),
        "itemunitsofservice": C.money_text(F.abs("units")),
        "itemcharges": C.money_text(F.abs("paid")),
        "itemservicedate": F.date_format("fromdate", "yyyy-MM-dd"),
        "itemactionflag": F.lit(str(C.ACTION_FLAG)),
        "itemprofessionalserviceflag": C.professional_flag(F.col("svc_line")).cast("string"),
        "itemnoncoveredcharges": C.money_text(F.col("allowed") - F.col("paid")),
        "itemndccode": F.lit(None).cast("string"),
        "itemcostshare": C.money_text(F.col("patientpay")),
        "itemplaceofservice": F.col("pos"),
    }


# Width of the line-id ranges packed together before a claim's ranges are
# joined: the most lines any first-level group can hold.
PACK_CHUNK_IDS = 4096


def pack_chunk(order: str = LINE_ID) -> Column:
    """The line-id range a line belongs to; ranges follow line-id order."""
    return F.floor(F.col(order) / F.lit(PACK_CHUNK_IDS)).alias("_chunk")


def pack_chunks(lines: DataFrame, values: dict[str, Column], order: str = LINE_ID, **aggregates: Column) -> DataFrame:
    """First packing level: per claim and line-id range, each value packed
    in line order (one slot per line, null as an empty slot), plus named
    aggregates over the range. A range holds at most ``PACK_CHUNK_IDS``
    lines, so no group of this level is unbounded."""
    items = F.struct(F.col(order).alias("_o"), *[v.alias(n) for n, v in values.items()])
    grouped = lines.groupBy(*CLAIM_KEY, pack_chunk(order)).agg(
        F.array_sort(F.collect_list(items)).alias("_items"), *[e.alias(n) for n, e in aggregates.items()]
    )
    return grouped.select(
        *CLAIM_KEY,
        "_chunk",
        *[F.array_join(F.transform("_items", _field(n)), PACK_SEP, "").alias(n) for n in values],
        *aggregates,
    )


def join_chunks(names: list[str]) -> dict[str, Column]:
    """Second level: aggregates that join a claim's packed ranges in order."""
    parts = F.array_sort(F.collect_list(F.struct(F.col("_chunk"), *[F.col(n) for n in names])))
    return {"_parts": parts}


def chunk_fields(names: list[str]) -> list[Column]:
    return [F.array_join(F.transform("_parts", _field(n)), PACK_SEP).alias(n) for n in names]


def pack_lines(
    lines: DataFrame, values: dict[str, Column], order: str = LINE_ID
) -> DataFrame:
    """Pack per-line values into aligned ';' lists, one slot per line.

    Lines are packed in two levels: within bounded line-id ranges of a claim
    (sorting and formatting happen there, in parallel), then the ranges'
    packed texts are joined in range order. A null value leaves an empty
    slot, so all fields have as many slots as the claim has lines. The
    record layout needs each claim as one row, so the second level holds one
    claim's packed text, which is the size of the output row itself.
    """
    names = list(values)
    chunks = pack_chunks(lines, values, order)
    packed = chunks.groupBy(*CLAIM_KEY).agg(*[e.alias(n) for n, e in join_chunks(names).items()])
    return packed.select(*CLAIM_KEY, *chunk_fields(names))


def _field(name: str):
    return lambda item: item[name]


def pack_claim_lines(lines: DataFrame) -> DataFrame:
    return pack_lines(lines, packed_line_values())
