"""Text records exchanged with an external classifier.

Claims go out as one headerless comma-separated record per claim, in
layout order; results come back the same way. Both directions are column
expressions (``concat_ws``, ``from_csv``), with no Python per row.

A field may be double-quoted, and then hold commas; a doubled quote inside
stands for one quote. An empty field is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimweave.schemas import RESULT_RECORD_FIELDS, ddl

# Possessive groups match in a loop; plain ones would recurse once per repetition and exhaust the stack on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_MALFORMED = "_malformed"


def record_pattern(n_fields: int) -> str:
    """Regex for a record of exactly ``n_fields`` well-formed fields."""
    return rf"^{_FIELD}(?:,{_FIELD}){{{n_fields - 1}}}$"


def _judged_records(raw: DataFrame, fields: list[tuple[str, T.DataType]], value: str) -> DataFrame:
    """``raw`` with ``valid``, ``problem`` and the struct ``_fields``, null for an invalid record."""
    rec = F.col(value)
    schema = T.StructType([*[T.StructField(n, t) for n, t in fields], T.StructField(_MALFORMED, T.StringType())])
    parsed = F.from_csv(rec, ddl(schema), {"escape": '"', "dateFormat": "yyyy-MM-dd", "columnNameOfCorruptRecord": _MALFORMED})
    problem = (
        F.when(rec.isNull(), F.lit("null record"))
        .when(~rec.rlike(record_pattern(len(fields))), F.lit(f"not {len(fields)} well-formed fields"))
        .when(F.col(f"_fields.{_MALFORMED}").isNotNull(), F.lit("a value that is not of its field's type"))
    )
    # Both are outputs of one-row generators: filters on them cannot be pushed
    # beneath, so no record is parsed again for each predicate that uses a field.
    once = raw.select("*", F.inline(F.array(F.struct(parsed.alias("_fields")))))
    judged = once.select("*", F.inline(F.array(F.struct(problem.alias("problem")))))
    fine = F.col("problem").isNull()
    return judged.select(*raw.columns, fine.alias("valid"), "problem", F.when(fine, F.col("_fields")).alias("_fields"))


def parse_records(
    raw: DataFrame, fields: list[tuple[str, T.DataType]] = RESULT_RECORD_FIELDS, value: str = "record"
) -> DataFrame:
    """Parse every row of ``raw``: typed fields plus ``valid`` and ``problem``.

    A record is valid when it has exactly ``len(fields)`` well-formed fields
    and every typed field is empty or readable as its type (integers as
    integer text in range). Other columns of ``raw`` are kept.
    """
    judged = _judged_records(raw, fields, value)
    return judged.select(*raw.columns, "valid", "problem", *[F.col(f"_fields.{n}").alias(n) for n, _ in fields])


def decode_records(
    raw: DataFrame, fields: list[tuple[str, T.DataType]] = RESULT_RECORD_FIELDS
) -> tuple[DataFrame, DataFrame]:
    """Split classifier output into (valid distinct records, quarantine).

    Valid records are de-duplicated on their exact text, keeping the
    smallest ``partition_id``; the aggregation is partial on the map side,
    so a record repeated in a third of all rows never gathers in one task.
    The quarantine keeps every malformed row with its partition and reason.
    """
    parsed = _judged_records(raw, fields, "record")
    valid = (
        parsed.where("valid")
        .groupBy("record")
        .agg(
            F.min("partition_id").alias("partition_id"),
            F.any_value("_fields").alias("_f"),
        )
        .select("partition_id", "record", *[F.col(f"_f.{n}").alias(n) for n, _ in fields])
    )
    quarantine = parsed.where(~F.col("valid")).select("partition_id", "record", "problem")
    return valid, quarantine


def encode_records(df: DataFrame, columns: list[str] | None = None, sep: str = ",") -> DataFrame:
    """One headerless text record per row, fields in ``columns`` order.

    Dates are written ``yyyy-MM-dd`` and floating-point amounts with two
    decimals (never in exponent notation); nulls become empty fields. A value
    holding the separator, a quote or a line break is quoted, with quotes
    doubled. Characters outside printable ASCII become '?', as the
    classifier reads single-byte text.
    """
    cols = columns or df.columns
    types = dict(df.dtypes)
    parts = []
    for c in cols:
        v = F.col(c)
        if types[c] == "date":
            v = F.date_format(v, "yyyy-MM-dd")
        elif types[c] in ("double", "float"):
            v = v.cast("decimal(38,2)").cast("string")
        else:
            v = v.cast("string")
        v = F.regexp_replace(v, r"[^\x20-\x7E\t]", "?")
        quoted = F.concat(F.lit('"'), F.regexp_replace(v, '"', '""'), F.lit('"'))
        needs_quotes = v.contains(sep) | v.contains('"')
        parts.append(F.coalesce(F.when(needs_quotes, quoted).otherwise(v), F.lit("")))
    return df.select(F.concat_ws(sep, *parts).alias("value"))
