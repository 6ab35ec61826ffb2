"""Declared schemas for every table the library reads or writes.

Nothing is inferred: inputs are read with these ``StructType`` values, so a
changed upstream file fails loudly instead of silently re-typing a column.
Fixed-width record limits (field width and repeat count) travel as field
metadata, under the keys ``width`` and ``repeats``.
"""

from __future__ import annotations

from pyspark.sql import types as T

CLAIM_KEY = ["member_id", "claimid"]
LINE_ID = "sequencenumber"
PACK_SEP = ";"

# Numbered diagnosis and present-on-admission columns are read up to this slot.
MAX_DIAGNOSIS_SLOTS = 24

S = T.StringType()
D = T.DateType()
I = T.IntegerType()
L = T.LongType()
F = T.DoubleType()
B = T.BooleanType()


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CLAIM_LINES = _struct(
    [
        ("sequencenumber", L),
        ("member_id", S),
        ("claimid", S),
        ("paid", F),
        ("svc_line", S),
        ("allowed", F),
        ("billed", F),
        ("hcpcs", S),
        ("modifier", S),
        ("modifier2", S),
        ("revcode", S),
        ("units", F),
        ("fromdate", D),
        ("patientpay", F),
        ("pos", S),
        ("providerid", S),
        ("claim_fromdate", D),
        ("claim_todate", D),
        ("billtype", S),
        ("dischargestatus", S),
        ("mr_paid", F),
        ("icdversion", S),
        ("providerzip", S),
        ("operating_prv_id", S),
    ]
    + [(f"icddiag{i}", S) for i in range(1, 13)]
    + [(f"poa{i}", S) for i in range(1, 13)]
    + [("loaded_at", T.TimestampNTZType())]
)

MEMBERS = _struct([("member_id", S), ("gender", S), ("dob", D)])

CLASSIFIER_OUTPUT = _struct([("partition_id", I), ("record", S)])

SERVICE_GROUPS = _struct(
    [
        ("finalgroup", S),
        ("group_description", S),
        ("finalgrouptype", S),
        ("finalgroupcategory", S),
        ("group_service_line", S),
    ]
)
GROUP_TYPES = _struct([("finalgrouptype", S), ("type_description", S)])
GROUP_CATEGORIES = _struct([("finalgroupcategory", S), ("category_description", S)])

RULE_VERSIONS = _struct([("version", S), ("valid_from", D), ("valid_to", D)])
PROCEDURE_MAP = _struct([("version", S), ("hcpcs", S), ("finalgroup", S), ("preventive", B)])
DIAGNOSIS_MAP = _struct([("version", S), ("diagnosis", S), ("finalgroup", S), ("preventive", B)])

TABLE_SCHEMAS = {
    "claim_lines": CLAIM_LINES,
    "members": MEMBERS,
    "classifier_output": CLASSIFIER_OUTPUT,
    "service_groups": SERVICE_GROUPS,
    "group_types": GROUP_TYPES,
    "group_categories": GROUP_CATEGORIES,
    "rule_versions": RULE_VERSIONS,
    "procedure_map": PROCEDURE_MAP,
    "diagnosis_map": DIAGNOSIS_MAP,
}

# Line-level result of either classifier, after descriptions are added.
LINE_RESULT = _struct(
    [
        ("sequencenumber", L),
        ("finalgroup", S),
        ("finalgrouptype", S),
        ("finalgroupcategory", S),
        ("group_description", S),
        ("group_service_line", S),
        ("type_description", S),
        ("category_description", S),
    ]
)

# The 12 fields of a classifier output record, in record order.
RESULT_RECORD_FIELDS = [
    ("patientid", S),
    ("medicalrecordnumber", S),
    ("versionused", S),
    ("claimprocessedflag", I),
    ("claimedits", S),
    ("numvisits", I),
    ("itemvisitid", S),
    ("itemfinalgroup", S),
    ("itemfinalgrouptype", S),
    ("itemfinalgroupcategory", S),
    ("itempackagingflag", S),
    ("overallclaimtype", I),
]
RESULT_RECORD = _struct(RESULT_RECORD_FIELDS)

# The classifier's claim input layout: (name, type, field width, repeat count),
# in record order. Fields repeated more than once are ';'-packed lists, one
# slot per line (999 slots) or per code.
CLAIM_LAYOUT_FIELDS = [
    ("patientname", S, 30, 1),
    ("accountnumber", S, 24, 1),
    ("medicalrecordnumber", S, 24, 999),
    ("nationalprovideridentifier", S, 13, 1),
    ("admitdate", D, 10, 1),
    ("dischargedate", D, 10, 1),
    ("birthdate", D, 10, 1),
    ("ageinyears", I, 3, 1),
    ("sex", S, 1, 1),
    ("typeofbill", S, 4, 1),
    ("conditioncode", S, 2, 11),
    ("dischargestatus", I, 2, 1),
    ("userkey1", S, 15, 1),
    ("userkey2", S, 15, 1),
    ("totalcharges", F, 10, 1),
    ("principaldiagnosis", S, 8, 1),
    ("secondarydiagnosis", S, 8, 24),
    ("reasonforvisitdiagnosis", S, 8, 3),
    ("procedurehcpcs", S, 5, 999),
    ("itemmodifier1", S, 2, 999),
    ("itemmodifier2", S, 2, 999),
    ("itemmodifier3", S, 2, 999),
    ("itemmodifier4", S, 2, 999),
    ("itemmodifier5", S, 2, 999),
    ("itemrevenuecode", S, 4, 999),
    ("itemunitsofservice", S, 10, 999),
    ("itemcharges", S, 10, 999),
    ("itemservicedate", S, 10, 999),
    ("itemactionflag", S, 1, 999),
    ("occurrencecode", S, 2, 10),
    ("occurrencecodedate", S, 10, 10),
    ("itemprofessionalserviceflag", S, 1, 999),
    ("icdversionqualifier", I, 1, 1),
    ("principaldiagnosispoa", S, 1, 1),
    ("secondarydiagnosispoa", S, 1, 24),
    ("valuecode", S, 2, 12),
    ("valuecodeamount", S, 9, 12),
    ("admitpriority", I, 1, 1),
    ("itemnoncoveredcharges", S, 10, 999),
    ("filler_formerlypointoforigin", S, 1, 1),
    ("providerzipcode", I, 9, 1),
    ("itemndccode", S, 13, 999),
    ("userdefinednumberofvisits", I, 2, 1),
    ("operatingphysician", S, 25, 1),
    ("patientid", S, 40, 1),
    ("externalcauseofinjurydiagnosis", S, 8, 12),
    ("externalcauseofinjurydiagnosispoa", S, 1, 12),
    ("drugcharges", F, 10, 1),
    ("observationcharges", F, 10, 1),
    ("observationunits", I, 10, 1),
    ("supplycharges", F, 10, 1),
    ("claimtype", S, 1, 1),
    ("financialpayer", I, 1, 1),
    ("memberbenefitplan", I, 1, 1),
    ("itemcostshare", S, 10, 999),
    ("itemplaceofservice", S, 2, 999),
]



def record_layout(fields: list[tuple]) -> T.StructType:
    """A record layout from rows ``(name, type, width, repeats)`` in record order.

    A fifth value names the prepared claim field that fills the layout's
    field, where their names differ (see ``operators.layout.arrange_claims``).
    """
    return T.StructType([
        T.StructField(n, t, True, {"width": w, "repeats": r, **({"source": source[0]} if source else {})})
        for n, t, w, r, *source in fields
    ])


CLAIM_LAYOUT = record_layout(CLAIM_LAYOUT_FIELDS)

# The 130 result fields a classifier appends to the 56 echoed input fields,
# in record order (names as in the classifier's output layout, with the
# classification system's name written as "group").
CLAIM_RESULT_OUTPUT_FIELDS = [
    ("versionused", S),
    ("claimprocessedflag", I),
    ("claimprocessedwarning", I),
    ("itemmodifier1edits", S),
    ("itemmodifier2edits", S),
    ("itemmodifier3edits", S),
    ("itemmodifier4edits", S),
    ("itemmodifier5edits", S),
    ("principaldiagnosiseditsoutpatient", S),
    ("secondarydiagnosiseditsoutpatient", S),
    ("itemprocedureedits", S),
    ("claimedits", S),
    ("productversion", S),
    ("itemprofessionalserviceexclusion", S),
    ("reasonforvisitdiagnosisedits", S),
    ("numvisits", I),
    ("itemvisitid", S),
    ("itemlinesinvisit", S),
    ("itemvisitdate", S),
    ("itemvisitprocessedwarning", S),
    ("itemoverallvisittype", S),
    ("itemmedicalvisitdiagnosis", S),
    ("itemfinalgroup", S),
    ("itemfinalgrouptype", S),
    ("itemfinalgroupcategory", S),
    ("itemmultiprocdiscountingflag", S),
    ("itemrepeatancillarydiscountingflag", S),
    ("itembilateraldiscountingflag", S),
    ("itemterminatedprocedurediscountingflag", S),
    ("itemunassignedflag", S),
    ("itempackagedperdiemflag", S),
    ("itempackagingflag", S),
    ("itemsameprocconsflag", S),
    ("itemclinicalprocconsflag", S),
    ("itemservicedateedits", S),
    ("itemrevenuecodeedits", S),
    ("itemrelationshipedits", S),
    ("itembaseprocedure", S),
    ("usedreasonforvisitdiagnosis", S),
    ("itempaidunitsofservice", S),
    ("itemadjustedgroupweight", S),
    ("itemfullgroupweight", S),
    ("itemaddonpayment", S),
    ("itemblendedpayment", S),
    ("itemblendedpercent", S),
    ("itemgrouppayment", S),
    ("itemexistingpayment", S),
    ("itempaymentpercent", S),
    ("itemtotalpayment", S),
    ("itempaymentaction", S),
    ("visitadjustedgroupweight", S),
    ("visitfullgroupweight", S),
    ("visitaddonpayment", S),
    ("visitblendedpayment", S),
    ("visitexistingpayment", S),
    ("visitnontransitionpayment", S),
    ("visittransitiongrouppayment", S),
    ("visitpaymentnooutliers", S),
    ("visittotalpayment", S),
    ("adjustedgroupweight", F),
    ("fullgroupweight", F),
    ("addonpayment", F),
    ("blendedpayment", F),
    ("grouppayment", F),
    ("existingpayment", F),
    ("nontransitionpayment", F),
    ("transitiongrouppayment", F),
    ("totalpayment", F),
    ("claimrecordtype", I),
    ("paymentaction", I),
    ("costoutlierpayment", F),
    ("itemsecondaryindex", S),
    ("itemsuppressnccicodes", S),
    ("paymentnooutliers", F),
    ("remainingdeductible", F),
    ("itemalternatepayment", S),
    ("alternatepayment", F),
    ("itemperdiempayment", S),
    ("perdiempayment", F),
    ("itemrevenuecodeaddonpayment", S),
    ("revenuecodeaddonpayment", F),
    ("itemnongrouppayment", S),
    ("nongrouppayment", F),
    ("itemcostoutlierpayment", S),
    ("itemalternatetransitionpayment", S),
    ("itemtotalprocedurecharges", S),
    ("itemgroupcost", S),
    ("itemgrouptype", S),
    ("visitgrouppayment", S),
    ("usedprincipaldiagnosis", S),
    ("usedsecondarydiagnosis", S),
    ("itemrecurringservicesflag", S),
    ("itemagencyedits", S),
    ("itempaymentadjustmentflag", S),
    ("itemdiagnosisrequiresmodifier", S),
    ("itemactionflagused", S),
    ("itemcodeofprocedurecodepair", S),
    ("itemmuemaxunitsallowed", S),
    ("itemcolumn2suppressnccicodes", S),
    ("itemusedunitsofservice", S),
    ("itemacuityindicator", S),
    ("itemlabpayment", S),
    ("lab", F),
    ("papepayment", F),
    ("itempayment", S),
    ("costoutlierthreshold", F),
    ("itemcostoutlierthreshold", S),
    ("itemusedprocedure", S),
    ("accessfeeamount", S),
    ("item340bdiscountflag", S),
    ("itemdmemodifierpresentflag", S),
    ("itempreventiveserviceflag", S),
    ("itemvisitpreventivemedicinediagnosispresentflag", S),
    ("itemwithholdingamount", S),
    ("overallclaimtype", I),
    ("itemproceduregroup", S),
    ("reimbursementtype", I),
    ("itemcutbackamount", S),
    ("totalcutbackpayment", F),
    ("totalcutbackpercent", F),
    ("totalitempaymentsubjecttocutback", F),
    ("itemservicedatetofromdateflag", S),
    ("itemservicelineindicator", S),
    ("itemuserdefinedadjustmentamount", S),
    ("userdefinedadjustmentamount", F),
    ("smartactreductionamount", F),
    ("apecoutliercomponent", F),
    ("visitapecpayment", S),
    ("visitapecoutliercomponent", S),
    ("itemmodifierjwpresentflag", S),
]

CLAIM_RESULT = T.StructType(
    list(CLAIM_LAYOUT.fields)
    + [T.StructField(n, t, True) for n, t in CLAIM_RESULT_OUTPUT_FIELDS]
)


def ddl(schema: T.StructType) -> str:
    """DDL text of a schema, for functions that take a schema string."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
