"""Claim-level jobs: folding current lines into claim records.

Every job takes the Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave import session
from claimweave.operators import claims as ops
from claimweave.operators.classify import Codes, claim_versions, visit_table
from claimweave.operators.classify import screen_claims as screen
from claimweave.operators.current import line_spine
from claimweave.operators.layout import check_layout as layout_violations
from claimweave.operators.layout import claim_records, conform_to_schema
from claimweave.plans import sql
from claimweave.plans.common import current, current_by_member
from claimweave.schemas import CLAIM_KEY, CLAIM_LAYOUT, LINE_ID
from claimweave.sources.records import encode_records
from claimweave.sources.tables import ClaimTables


def pack_claim_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each claim's line values as aligned ';' lists in line-id order."""
    return ops.pack_claim_lines(current(spark, root, ops.PACKED_COLUMNS))


_M2 = "CASE WHEN {x} IS NULL THEN '' ELSE CAST(CAST(round({x}, 2) AS DECIMAL(38,2)) AS VARCHAR) END"
PACK_CLAIM_LINES_SQL = sql.with_(sql.CURRENT) + f"""
SELECT member_id, claimid,
  string_agg(CAST(sequencenumber AS VARCHAR), ';' ORDER BY sequencenumber) AS medicalrecordnumber,
  string_agg(coalesce(hcpcs, 'XX'), ';' ORDER BY sequencenumber) AS procedurehcpcs,
  string_agg(coalesce(modifier, ''), ';' ORDER BY sequencenumber) AS itemmodifier1,
  string_agg(coalesce(modifier2, ''), ';' ORDER BY sequencenumber) AS itemmodifier2,
  string_agg(coalesce(revcode, ''), ';' ORDER BY sequencenumber) AS itemrevenuecode,
  string_agg({_M2.format(x='abs(units)')}, ';' ORDER BY sequencenumber) AS itemunitsofservice,
  string_agg({_M2.format(x='abs(paid)')}, ';' ORDER BY sequencenumber) AS itemcharges,
  string_agg(strftime(fromdate, '%Y-%m-%d'), ';' ORDER BY sequencenumber) AS itemservicedate,
  string_agg('0', ';' ORDER BY sequencenumber) AS itemactionflag,
  string_agg(CASE WHEN starts_with(svc_line, 'P') THEN '1' ELSE '0' END, ';' ORDER BY sequencenumber)
    AS itemprofessionalserviceflag,
  string_agg({_M2.format(x='allowed - paid')}, ';' ORDER BY sequencenumber) AS itemnoncoveredcharges,
  string_agg('', ';' ORDER BY sequencenumber) AS itemndccode,
  string_agg({_M2.format(x='patientpay')}, ';' ORDER BY sequencenumber) AS itemcostshare,
  string_agg(coalesce(pos, ''), ';' ORDER BY sequencenumber) AS itemplaceofservice
FROM cur GROUP BY member_id, claimid"""


def claim_header(spark: SparkSession, root: str) -> DataFrame:
    """Header values per claim: provider, dates, codes, totals, physician, ZIP."""
    return ops.claim_header(current(spark, root, ops.HEADER_COLUMNS))


CLAIM_HEADER_SQL = sql.with_(sql.CURRENT, sql.FIRST_LINE) + """
SELECT c.member_id, c.claimid, f.providerid AS nationalprovideridentifier,
       c.admitdate, c.dischargedate, f.billtype AS typeofbill, f.dischargestatus,
       c.totalcharges, c.operatingphysician, f.providerzip AS providerzipcode, f.svc_line
FROM (SELECT member_id, claimid, min(claim_fromdate) AS admitdate, max(claim_todate) AS dischargedate,
             sum(mr_paid) AS totalcharges, max(operating_prv_id) AS operatingphysician
      FROM cur GROUP BY member_id, claimid) c
JOIN first_line f ON f.member_id = c.member_id AND f.claimid = c.claimid"""


def claim_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    """The first line's principal diagnosis and packed secondary diagnoses."""
    return ops.claim_diagnoses(current(spark, root, ops.CODE_COLUMNS))


CLAIM_DIAGNOSES_SQL = sql.with_(sql.CURRENT, sql.FIRST_LINE) + """
SELECT member_id, claimid, icddiag1 AS principaldiagnosis,
       coalesce(array_to_string(list_filter([icddiag2, icddiag3, icddiag4, icddiag5, icddiag6, icddiag7,
         icddiag8, icddiag9, icddiag10, icddiag11, icddiag12], lambda x: x IS NOT NULL), ';'), '')
         AS secondarydiagnosis
FROM first_line"""


def claim_poa(spark: SparkSession, root: str) -> DataFrame:
    """The first line's normalized principal and packed secondary POA values."""
    return ops.claim_poa(current(spark, root, ops.CODE_COLUMNS))


_NP = "CASE WHEN {x} IN ('Y', 'N', 'U', 'W') THEN {x} WHEN {x} = '1' THEN 'Y' ELSE 'N' END"
CLAIM_POA_SQL = sql.with_(sql.CURRENT, sql.FIRST_LINE) + f"""
SELECT member_id, claimid, {_NP.format(x='poa1')} AS principaldiagnosispoa,
       concat_ws(';', {', '.join(_NP.format(x=f'poa{i}') for i in range(2, 13))}) AS secondarydiagnosispoa
FROM first_line"""


def icd_qualifier(spark: SparkSession, root: str) -> DataFrame:
    """The diagnosis-code version qualifier of each claim."""
    return ops.icd_qualifier(current(spark, root, ops.CLAIM_KEY + ["icdversion"]))


ICD_QUALIFIER_SQL = sql.with_(sql.CURRENT, sql.FIRST_LINE) + """
SELECT member_id, claimid,
       CASE WHEN regexp_full_match(substr(icdversion, 2, 1), '[0-9]')
            THEN CAST(substr(icdversion, 2, 1) AS INTEGER) END AS icdversionqualifier
FROM first_line"""


def member_age(spark: SparkSession, root: str) -> DataFrame:
    """Claims with the member's sex, birth date and age at admission."""
    t = ClaimTables(spark, root)
    return ops.member_age(current(spark, root, ops.CLAIM_KEY + ["claim_fromdate"]), t.members())


MEMBER_AGE_SQL = sql.with_(sql.CURRENT) + """
SELECT c.member_id, c.claimid, c.admitdate, m.gender AS sex, m.dob AS birthdate,
       CAST(floor(date_diff('day', m.dob, c.admitdate) / 365.25) AS INTEGER) AS ageinyears
FROM (SELECT member_id, claimid, min(claim_fromdate) AS admitdate FROM cur GROUP BY member_id, claimid) c
LEFT JOIN (SELECT DISTINCT member_id, gender, dob FROM members) m ON m.member_id = c.member_id"""


def screen_claims(spark: SparkSession, root: str) -> DataFrame:
    """Processed flag and edit code per claim; no first-line diagnosis rejects."""
    return screen(current(spark, root, ["member_id", "claimid", "icddiag1"]), Codes())


SCREEN_CLAIMS_SQL = sql.with_(sql.CURRENT, sql.FIRST_LINE) + """
SELECT member_id, claimid,
       CASE WHEN icddiag1 IS NULL THEN 5 ELSE 0 END AS claimprocessedflag,
       CASE WHEN icddiag1 IS NULL THEN '3122' END AS claimedits
FROM first_line"""


def select_rule_version(spark: SparkSession, root: str) -> DataFrame:
    """The quarterly rule version in force on each claim's admit date."""
    t = ClaimTables(spark, root)
    cur = current(spark, root, ["member_id", "claimid", "claim_fromdate"])
    claims = ops.fold_claims(cur, admitdate=F.min("claim_fromdate"))
    return claim_versions(claims, t.rule_versions()).select(*CLAIM_KEY, "admitdate", "versionused")


SELECT_RULE_VERSION_SQL = sql.with_(sql.CURRENT) + """
SELECT c.member_id, c.claimid, c.admitdate, v.version AS versionused
FROM (SELECT member_id, claimid, min(claim_fromdate) AS admitdate FROM cur GROUP BY member_id, claimid) c
LEFT JOIN rule_versions v ON v.valid_from <= c.admitdate AND c.admitdate < v.valid_to"""


def form_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits per claim, one per service date, with ids, dates and line counts."""
    cur = current(spark, root, ["member_id", "claimid", "fromdate", "icddiag1"])
    visits = visit_table(cur)
    claims = ops.fold_claims(cur, first=["icddiag1"])
    visits = visits.join(claims, CLAIM_KEY)
    numvisits = F.when(F.col("icddiag1").isNull(), F.lit(0)).otherwise(F.col("visits_in_claim"))
    visits = visits.select(
        *CLAIM_KEY, "fromdate", "itemvisitid", "itemlinesinvisit", numvisits.cast("int").alias("numvisits")
    )
    out = cur.select(LINE_ID, *CLAIM_KEY, "fromdate").join(visits, CLAIM_KEY + ["fromdate"])
    return out.select(
        LINE_ID,
        *CLAIM_KEY,
        "itemvisitid",
        F.col("fromdate").alias("itemvisitdate"),
        "itemlinesinvisit",
        "numvisits",
    )


FORM_VISITS_SQL = sql.with_(sql.CURRENT, sql.FIRST_LINE) + """,
v AS (
  SELECT member_id, claimid, fromdate, count(*) AS n,
         row_number() OVER (PARTITION BY member_id, claimid ORDER BY fromdate) AS visitid,
         count(*) OVER (PARTITION BY member_id, claimid) AS nvis
  FROM cur GROUP BY member_id, claimid, fromdate)
SELECT l.sequencenumber, l.member_id, l.claimid, CAST(v.visitid AS INTEGER) AS itemvisitid,
       l.fromdate AS itemvisitdate, CAST(v.n AS INTEGER) AS itemlinesinvisit,
       CAST(CASE WHEN f.icddiag1 IS NULL THEN 0 ELSE v.nvis END AS INTEGER) AS numvisits
FROM cur l
JOIN v ON v.member_id = l.member_id AND v.claimid = l.claimid AND v.fromdate = l.fromdate
JOIN first_line f ON f.member_id = l.member_id AND f.claimid = l.claimid"""


def prepared_claims(spark: SparkSession, root: str) -> DataFrame:
    """Prepared claims (claimid plus the 56 layout fields), not saved."""
    t = ClaimTables(spark, root)
    return claim_records(current_by_member(spark, root, ops.RECORD_COLUMNS), t.members())


def prepare_claims(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fold current lines and members into prepared claims and save them with
    the spine of line ids; returns the saved claim table.

    Both tables are written as Parquet under ``out_dir`` (by default a new
    folder under the session's shared checkpoint folder).
    """
    out_dir = out_dir or session.fresh_path(spark, "prepared")
    t = ClaimTables(spark, root)
    prepared_claims(spark, root).write.mode("overwrite").parquet(f"{out_dir}/claims")
    line_spine(t.claim_lines()).write.mode("overwrite").parquet(f"{out_dir}/spine")
    return spark.read.parquet(f"{out_dir}/claims")


_PREP_M2 = _M2
PREPARE_CLAIMS_SQL = sql.with_(sql.CURRENT, sql.FIRST_LINE) + f""",
agg AS (
  SELECT member_id, claimid, min(claim_fromdate) AS admitdate, max(claim_todate) AS dischargedate,
         sum(mr_paid) AS totalcharges, max(operating_prv_id) AS operatingphysician,
  string_agg(CAST(sequencenumber AS VARCHAR), ';' ORDER BY sequencenumber) AS medicalrecordnumber,
  string_agg(coalesce(hcpcs, 'XX'), ';' ORDER BY sequencenumber) AS procedurehcpcs,
  string_agg(coalesce(modifier, ''), ';' ORDER BY sequencenumber) AS itemmodifier1,
  string_agg(coalesce(modifier2, ''), ';' ORDER BY sequencenumber) AS itemmodifier2,
  string_agg(coalesce(revcode, ''), ';' ORDER BY sequencenumber) AS itemrevenuecode,
  string_agg({_PREP_M2.format(x='abs(units)')}, ';' ORDER BY sequencenumber) AS itemunitsofservice,
  string_agg({_PREP_M2.format(x='abs(paid)')}, ';' ORDER BY sequencenumber) AS itemcharges,
  string_agg(strftime(fromdate, '%Y-%m-%d'), ';' ORDER BY sequencenumber) AS itemservicedate,
  string_agg('0', ';' ORDER BY sequencenumber) AS itemactionflag,
  string_agg(CASE WHEN starts_with(svc_line, 'P') THEN '1' ELSE '0' END, ';' ORDER BY sequencenumber)
    AS itemprofessionalserviceflag,
  string_agg({_PREP_M2.format(x='allowed - paid')}, ';' ORDER BY sequencenumber) AS itemnoncoveredcharges,
  string_agg('', ';' ORDER BY sequencenumber) AS itemndccode,
  string_agg({_PREP_M2.format(x='patientpay')}, ';' ORDER BY sequencenumber) AS itemcostshare,
  string_agg(coalesce(pos, ''), ';' ORDER BY sequencenumber) AS itemplaceofservice
  FROM cur GROUP BY member_id, claimid),
m AS (SELECT DISTINCT member_id, gender, dob FROM members)
SELECT a.claimid, NULL::VARCHAR AS patientname, NULL::VARCHAR AS accountnumber, a.medicalrecordnumber,
  f.providerid AS nationalprovideridentifier, a.admitdate, a.dischargedate, m.dob AS birthdate,
  CAST(floor(date_diff('day', m.dob, a.admitdate) / 365.25) AS INTEGER) AS ageinyears,
  m.gender AS sex, f.billtype AS typeofbill, NULL::VARCHAR AS conditioncode,
  CASE WHEN regexp_full_match(f.dischargestatus, '[0-9]+') THEN TRY_CAST(f.dischargestatus AS INTEGER) END
    AS dischargestatus,
  '1' AS userkey1, '2' AS userkey2, a.totalcharges, f.icddiag1 AS principaldiagnosis,
  coalesce(array_to_string(list_filter([f.icddiag2, f.icddiag3, f.icddiag4, f.icddiag5, f.icddiag6,
    f.icddiag7, f.icddiag8, f.icddiag9, f.icddiag10, f.icddiag11, f.icddiag12], lambda x: x IS NOT NULL), ';'), '')
    AS secondarydiagnosis,
  NULL::VARCHAR AS reasonforvisitdiagnosis, a.procedurehcpcs, a.itemmodifier1, a.itemmodifier2,
  NULL::VARCHAR AS itemmodifier3, NULL::VARCHAR AS itemmodifier4, NULL::VARCHAR AS itemmodifier5,
  a.itemrevenuecode, a.itemunitsofservice, a.itemcharges, a.itemservicedate, a.itemactionflag,
  NULL::VARCHAR AS occurrencecode, NULL::VARCHAR AS occurrencecodedate, a.itemprofessionalserviceflag,
  CASE WHEN regexp_full_match(substr(f.icdversion, 2, 1), '[0-9]')
       THEN CAST(substr(f.icdversion, 2, 1) AS INTEGER) END AS icdversionqualifier,
  {_NP.format(x='f.poa1')} AS principaldiagnosispoa,
  concat_ws(';', {', '.join(_NP.format(x=f'f.poa{i}') for i in range(2, 13))}) AS secondarydiagnosispoa,
  NULL::VARCHAR AS valuecode, NULL::VARCHAR AS valuecodeamount, 9 AS admitpriority,
  a.itemnoncoveredcharges, NULL::VARCHAR AS filler_formerlypointoforigin,
  CASE WHEN regexp_full_match(f.providerzip, '[0-9]+') THEN TRY_CAST(f.providerzip AS INTEGER) END
    AS providerzipcode,
  a.itemndccode, NULL::INTEGER AS userdefinednumberofvisits, a.operatingphysician, a.member_id AS patientid,
  NULL::VARCHAR AS externalcauseofinjurydiagnosis, NULL::VARCHAR AS externalcauseofinjurydiagnosispoa,
  NULL::DOUBLE AS drugcharges, NULL::DOUBLE AS observationcharges, NULL::INTEGER AS observationunits,
  NULL::DOUBLE AS supplycharges, NULL::VARCHAR AS claimtype, NULL::INTEGER AS financialpayer,
  NULL::INTEGER AS memberbenefitplan, a.itemcostshare, a.itemplaceofservice
FROM agg a
JOIN first_line f ON f.member_id = a.member_id AND f.claimid = a.claimid
LEFT JOIN m ON m.member_id = a.member_id"""


def conform_to_layout(spark: SparkSession, root: str) -> DataFrame:
    """Prepared claims conformed to the declared layout.

    The claim table's own field metadata (here, a ``source`` note on every
    column) is merged with the layout's width and repeat metadata; keys of
    the table win. ``claimid``, which the layout lacks, is dropped.
    """
    claims = prepared_claims(spark, root)
    noted = claims.select(
        *[F.col(c).alias(c, metadata={"source": "prepared claims"}) for c in claims.columns]
    )
    return conform_to_schema(noted, CLAIM_LAYOUT)


def check_layout(spark: SparkSession, root: str) -> DataFrame:
    """Claim fields whose values exceed the layout's field widths or slots."""
    return layout_violations(current(spark, root, ops.LAYOUT_CHECK_COLUMNS))


CHECK_LAYOUT_SQL = sql.with_(sql.CURRENT, sql.FIRST_LINE) + """,
a AS (
  SELECT member_id, claimid, count(*) AS n, max(operating_prv_id) AS phys,
    bool_or(length(CAST(sequencenumber AS VARCHAR)) > 24) AS w_mrn,
    bool_or(length(coalesce(hcpcs, 'XX')) > 5) AS w_hcpcs,
    coalesce(bool_or(length(modifier) > 2), false) AS w_m1,
    coalesce(bool_or(length(modifier2) > 2), false) AS w_m2,
    coalesce(bool_or(length(revcode) > 4), false) AS w_rev,
    coalesce(bool_or(length(pos) > 2), false) AS w_pos
  FROM cur GROUP BY member_id, claimid),
j AS (
  SELECT a.*, f.providerid, f.providerzip, f.icddiag1,
    list_filter([f.icddiag2, f.icddiag3, f.icddiag4, f.icddiag5, f.icddiag6, f.icddiag7, f.icddiag8,
                 f.icddiag9, f.icddiag10, f.icddiag11, f.icddiag12], lambda x: x IS NOT NULL) AS sec
  FROM a JOIN first_line f ON f.member_id = a.member_id AND f.claimid = a.claimid),
c AS (
  SELECT member_id, claimid, 'medicalrecordnumber' AS field, 'width' AS reason, w_mrn AS bad FROM j
  UNION ALL SELECT member_id, claimid, 'medicalrecordnumber', 'slots', n > 999 FROM j
  UNION ALL SELECT member_id, claimid, 'procedurehcpcs', 'width', w_hcpcs FROM j
  UNION ALL SELECT member_id, claimid, 'procedurehcpcs', 'slots', n > 999 FROM j
  UNION ALL SELECT member_id, claimid, 'itemmodifier1', 'width', w_m1 FROM j
  UNION ALL SELECT member_id, claimid, 'itemmodifier1', 'slots', n > 999 FROM j
  UNION ALL SELECT member_id, claimid, 'itemmodifier2', 'width', w_m2 FROM j
  UNION ALL SELECT member_id, claimid, 'itemmodifier2', 'slots', n > 999 FROM j
  UNION ALL SELECT member_id, claimid, 'itemrevenuecode', 'width', w_rev FROM j
  UNION ALL SELECT member_id, claimid, 'itemrevenuecode', 'slots', n > 999 FROM j
  UNION ALL SELECT member_id, claimid, 'itemplaceofservice', 'width', w_pos FROM j
  UNION ALL SELECT member_id, claimid, 'itemplaceofservice', 'slots', n > 999 FROM j
  UNION ALL SELECT member_id, claimid, 'nationalprovideridentifier', 'width', length(providerid) > 13 FROM j
  UNION ALL SELECT member_id, claimid, 'providerzipcode', 'width', length(providerzip) > 9 FROM j
  UNION ALL SELECT member_id, claimid, 'operatingphysician', 'width', length(phys) > 25 FROM j
  UNION ALL SELECT member_id, claimid, 'patientid', 'width', length(member_id) > 40 FROM j
  UNION ALL SELECT member_id, claimid, 'principaldiagnosis', 'width', length(icddiag1) > 8 FROM j
  UNION ALL SELECT member_id, claimid, 'secondarydiagnosis', 'width',
                   len(list_filter(sec, lambda x: length(x) > 8)) > 0 FROM j
  UNION ALL SELECT member_id, claimid, 'secondarydiagnosis', 'slots', len(sec) > 24 FROM j)
SELECT member_id, claimid, field, reason FROM c WHERE bad"""


def encode_claim_records(spark: SparkSession, root: str) -> DataFrame:
    """Prepared claims as headerless comma-separated text, in layout order."""
    claims = prepared_claims(spark, root)
    return encode_records(claims, [f.name for f in CLAIM_LAYOUT.fields])
