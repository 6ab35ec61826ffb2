"""Scalar column expressions used when preparing claims.

All are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimweave.schemas import MAX_DIAGNOSIS_SLOTS, PACK_SEP

# Present-on-admission codes kept as they are; '1' is read as 'Y'.
POA_CODES = ["Y", "N", "U", "W"]

# Procedure code used when a line has none, and the fixed action flag.
MISSING_PROCEDURE = "XX"
ACTION_FLAG = 0

# Days per year used for age in whole years.
DAYS_PER_YEAR = 365.25


def normalize_poa(c: Column) -> Column:
    """'Y', 'N', 'U', 'W' stay; '1' becomes 'Y'; anything else, null included, 'N'."""
    return F.when(c.isin(*POA_CODES), c).when(c == F.lit("1"), F.lit("Y")).otherwise(F.lit("N"))


def professional_flag(svc_line: Column) -> Column:
    """1 when the service-line code starts with an upper-case 'P' as stored, else 0."""
    return F.when(svc_line.startswith("P"), F.lit(1)).otherwise(F.lit(0))


def procedure_code(hcpcs: Column) -> Column:
    """The procedure code, with the default for a missing (null) one."""
    return F.coalesce(hcpcs, F.lit(MISSING_PROCEDURE))


def icd_qualifier(icdversion: Column) -> Column:
    """Second character of the ICD version as an integer ('10' gives 0, '09' gives 9)."""
    second = F.substring(icdversion, 2, 1)
    return F.when(second.rlike("^[0-9]$"), second.cast("int"))


def age_in_years(on: Column, birth: Column) -> Column:
    """Whole years from ``birth`` to ``on``, as floor(days / 365.25)."""
    return F.floor(F.datediff(on, birth) / F.lit(DAYS_PER_YEAR)).cast("int")


def money_text(c: Column) -> Column:
    """A number as text with exactly two decimals, rounded half up ('-12.50')."""
    return c.cast("decimal(38,2)").cast("string")


def digits_as_int(c: Column) -> Column:
    """Text read as an integer only when it is all digits ('01' gives 1)."""
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("int"))


def numbered_columns(df: DataFrame, prefix: str, limit: int = MAX_DIAGNOSIS_SLOTS) -> list[str]:
    """Columns ``prefix1 .. prefix<limit>`` that exist, in numeric order.

    Numbers above ``limit`` are ignored and gaps are skipped, so a table with
    ``icddiag1``, ``icddiag2`` and ``icddiag10`` yields exactly those three.
    """
    pattern = re.compile(rf"^{re.escape(prefix)}(\d+)$")
    found = []
    for name in df.columns:
        m = pattern.match(name)
        if m and 1 <= int(m.group(1)) <= limit:
            found.append((int(m.group(1)), name))
    return [name for _, name in sorted(found)]


def column_family(df: DataFrame, prefix: str, limit: int = MAX_DIAGNOSIS_SLOTS) -> Column:
    """The numbered columns of a family as one array; nulls keep their slot."""
    cols = numbered_columns(df, prefix, limit)
    if not cols:
        raise ValueError(f"no {prefix}1..{prefix}{limit} column in the table")
    return F.array(*[F.col(c) for c in cols])


def join_skipping_nulls(arr: Column) -> Column:
    """Join an array with ';', dropping null items ('' when all are null)."""
    return F.array_join(arr, PACK_SEP)


def join_keeping_slots(arr: Column) -> Column:
    """Join an array with ';', a null item leaving an empty slot."""
    return F.array_join(arr, PACK_SEP, "")


def zip_items(*arrays: Column) -> Column:
    """Parallel arrays as one array of structs, position by position.

    The first array sets the length: shorter ones are padded with null and
    longer ones are cut. Field names follow the (aliased) input columns.
    """
    return F.slice(F.arrays_zip(*arrays), 1, F.size(arrays[0]))
