"""SQL fragments shared by the plain-SQL statements of the jobs.

Each job module keeps a plain-SQL statement of what it computes (DuckDB
dialect, over views named like the tables). The tests compare every job
with its statement. These fragments are the common ``WITH`` parts.
"""

# Current line versions: the latest loaded_at per line id.
CURRENT = """
cur AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY sequencenumber ORDER BY loaded_at DESC) AS rn_
    FROM claim_lines) WHERE rn_ = 1
)"""

# The first (lowest id) current line of each claim.
FIRST_LINE = """
first_line AS (
  SELECT * FROM cur
  QUALIFY row_number() OVER (PARTITION BY member_id, claimid ORDER BY sequencenumber) = 1
)"""

# The rule-table classification of every current line.
NATIVE = (
    CURRENT
    + ","
    + FIRST_LINE
    + """,
ctx AS (
  SELECT c.member_id, c.claimid, c.admitdate, f.icddiag1 AS principal, v.version AS versionused,
         (f.icddiag1 IS NOT NULL AND v.version IS NOT NULL) AS processed, c.claim_lines
  FROM (SELECT member_id, claimid, min(claim_fromdate) AS admitdate, count(*) AS claim_lines
        FROM cur GROUP BY member_id, claimid) c
  JOIN first_line f ON f.member_id = c.member_id AND f.claimid = c.claimid
  LEFT JOIN rule_versions v ON v.valid_from <= c.admitdate AND c.admitdate < v.valid_to
),
pl AS (
  SELECT l.sequencenumber, l.member_id, l.claimid, l.fromdate, l.paid, l.providerid, l.hcpcs,
         x.admitdate, x.principal, x.versionused, x.processed,
         CASE WHEN x.versionused IS NULL THEN '0' ELSE coalesce(pm.finalgroup, '999') END AS pgroup,
         coalesce(pm.preventive, false) AS ppreventive
  FROM cur l
  JOIN ctx x ON x.member_id = l.member_id AND x.claimid = l.claimid
  LEFT JOIN procedure_map pm ON pm.version = x.versionused AND pm.hcpcs = coalesce(l.hcpcs, 'XX')
),
pt AS (
  SELECT pl.*,
         CASE WHEN versionused IS NULL THEN '0' ELSE g.finalgrouptype END AS ptype,
         CASE WHEN versionused IS NULL THEN '0' ELSE g.finalgroupcategory END AS pcategory
  FROM pl LEFT JOIN service_groups g ON g.finalgroup = pl.pgroup
),
vis AS (
  SELECT member_id, claimid, fromdate,
         bool_or(ptype = '2') AS has_sig, bool_or(pgroup = '491') AS has_ind,
         count(*) AS lines_in_visit,
         row_number() OVER (PARTITION BY member_id, claimid ORDER BY fromdate) AS visitid
  FROM pt GROUP BY member_id, claimid, fromdate
),
res AS (
  SELECT pt.*, vis.has_sig, vis.has_ind, vis.visitid, vis.lines_in_visit,
         (pt.processed AND pt.pgroup = '491' AND NOT vis.has_sig) AS medical,
         CASE WHEN NOT pt.processed THEN '0'
              WHEN pt.pgroup = '491' AND NOT vis.has_sig THEN coalesce(dm.finalgroup, '999')
              ELSE pt.pgroup END AS finalgroup,
         coalesce(dm.preventive, false) AS dxprev, dm.finalgroup IS NOT NULL AS dxmapped
  FROM pt
  JOIN vis ON vis.member_id = pt.member_id AND vis.claimid = pt.claimid AND vis.fromdate = pt.fromdate
  LEFT JOIN diagnosis_map dm ON dm.version = pt.versionused AND dm.diagnosis = pt.principal
),
native AS (
  SELECT res.*,
         CASE WHEN NOT processed THEN '0' ELSE g.finalgrouptype END AS finalgrouptype,
         CASE WHEN NOT processed THEN '0' ELSE g.finalgroupcategory END AS finalgroupcategory,
         CASE WHEN medical THEN principal END AS medicalvisitdiagnosis
  FROM res LEFT JOIN service_groups g ON g.finalgroup = res.finalgroup
)"""
)


_F = '(?:"(?:[^"]|"")*"|[^,"]*)'
_INT = "({x} IS NULL OR (regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL))"

# Classifier output records: parsed, validated, de-duplicated on their text
# (smallest partition kept), then unpacked by position and checked for
# alignment of their item lists with their ids.
DECODED = f"""
parsed AS (
  SELECT partition_id, record,
         regexp_full_match(record, '{_F}(?:,{_F}){{11}}') AS shape_ok,
         list_transform(regexp_extract_all(record || ',', '({_F}),', 1),
           lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"')
                          WHEN x = '' THEN NULL ELSE x END) AS f
  FROM classifier_output
),
checked AS (
  SELECT partition_id, record, f,
         shape_ok AND {_INT.format(x='f[4]')} AND {_INT.format(x='f[6]')} AND {_INT.format(x='f[12]')}
           AS valid
  FROM parsed
),
decoded AS (
  SELECT min(partition_id) AS partition_id, record, any_value(f) AS f FROM checked WHERE valid GROUP BY record
),
records AS (
  SELECT partition_id, record, f[1] AS patientid, f[2] AS medicalrecordnumber, f[3] AS versionused,
         CAST(f[4] AS INTEGER) AS claimprocessedflag, f[5] AS claimedits, CAST(f[6] AS INTEGER) AS numvisits,
         f[7] AS itemvisitid, f[8] AS itemfinalgroup, f[9] AS itemfinalgrouptype,
         f[10] AS itemfinalgroupcategory, f[11] AS itempackagingflag, CAST(f[12] AS INTEGER) AS overallclaimtype
  FROM decoded
),
lists AS (
  SELECT r.*,
         coalesce(string_split(medicalrecordnumber, ';'), []::VARCHAR[]) AS ids,
         coalesce(string_split(itemvisitid, ';'), []::VARCHAR[]) AS l_v,
         coalesce(string_split(itemfinalgroup, ';'), []::VARCHAR[]) AS l_g,
         coalesce(string_split(itemfinalgrouptype, ';'), []::VARCHAR[]) AS l_t,
         coalesce(string_split(itemfinalgroupcategory, ';'), []::VARCHAR[]) AS l_c,
         coalesce(string_split(itempackagingflag, ';'), []::VARCHAR[]) AS l_p
  FROM records r
),
counted AS (
  SELECT *, len(ids) AS n,
         (len(l_v) = len(ids) AND len(l_g) = len(ids) AND len(l_t) = len(ids) AND len(l_c) = len(ids)
          AND len(l_p) = len(ids))
         OR (len(ids) >= 450 AND len(l_v) >= 450 AND len(l_g) >= 450 AND len(l_t) >= 450
             AND len(l_c) >= 450 AND len(l_p) >= 450) AS aligned
  FROM lists
),
positions AS (
  SELECT *, unnest(range(1, len(ids) + 1)) AS i FROM counted
),
unpacked AS (
  SELECT partition_id, record, patientid, aligned, CAST(i AS INTEGER) AS position,
         TRY_CAST(ids[i] AS BIGINT) AS sequencenumber, l_g[i] AS finalgroup, l_t[i] AS finalgrouptype,
         l_c[i] AS finalgroupcategory, l_v[i] AS visitid, l_p[i] AS packagingflag
  FROM positions
),
spine AS (SELECT DISTINCT sequencenumber FROM claim_lines),
best AS (
  SELECT sequencenumber, arg_min_null(struct_pack(g := finalgroup, t := finalgrouptype, c := finalgroupcategory),
                                      struct_pack(r := record, p := position)) AS b
  FROM unpacked WHERE aligned AND sequencenumber IS NOT NULL GROUP BY sequencenumber
),
restored AS (
  SELECT s.sequencenumber, coalesce(b.b.g, '0') AS finalgroup, coalesce(b.b.t, '0') AS finalgrouptype,
         coalesce(b.b.c, '0') AS finalgroupcategory
  FROM spine s LEFT JOIN best b ON b.sequencenumber = s.sequencenumber
)"""


def with_(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)
