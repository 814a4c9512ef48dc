"""The insurance model: customer documents split into three tables.

A customer document has an object id, seven scalar fields, one ``address``
record and a list of ``policies``.  It becomes one ``customers`` row, one
``addresses`` row and one ``policies`` row per policy, all keyed by
``customerid``.  Documents that lack what the split needs are invalid and are
left out of all three tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions import extjson as X
from docweave.functions.dates import table_instant_text
from docweave.operators.project import project_once
from docweave.operators.unnest import conform, extract_root, flatten_struct, unnest_array

ADDRESS_TYPE = T.StructType(
    [
        T.StructField("number", T.IntegerType()),
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip", T.StringType()),
    ]
)
POLICY_TYPE = T.StructType(
    [
        T.StructField("policyType", T.StringType()),
        T.StructField("policyNum", T.StringType()),
        T.StructField("nextRenewalDt", T.TimestampType()),
        T.StructField("model", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("value", T.IntegerType()),
    ]
)
# The decoded customer document.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("region", T.IntegerType()),
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
        T.StructField("cell", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("yob", T.TimestampType()),
        T.StructField("gender", T.StringType()),
        T.StructField("address", ADDRESS_TYPE),
        T.StructField("policies", T.ArrayType(POLICY_TYPE)),
    ]
)

# The three warehouse tables; no column is declared required.
CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customerid", T.StringType()),
        T.StructField("region", T.LongType()),
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
        T.StructField("cell", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("yob", T.StringType()),
        T.StructField("gender", T.StringType()),
    ]
)
ADDRESSES_SCHEMA = T.StructType(
    [
        T.StructField("customerid", T.StringType()),
        T.StructField("number", T.LongType()),
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip", T.StringType()),
    ]
)
POLICIES_SCHEMA = T.StructType(
    [
        T.StructField("customerid", T.StringType()),
        T.StructField("policyType", T.StringType()),
        T.StructField("policyNum", T.StringType()),
        T.StructField("nextRenewalDt", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("year", T.LongType()),
        T.StructField("value", T.LongType()),
    ]
)
TABLE_SCHEMAS = {"customers": CUSTOMERS_SCHEMA, "addresses": ADDRESSES_SCHEMA, "policies": POLICIES_SCHEMA}

_ROOT_STRINGS = ("firstname", "lastname", "email", "gender")
_ADDRESS_STRINGS = ("street", "city", "state", "zip")
_POLICY_STRINGS = ("policyType", "policyNum", "model")

REASON = "reason"


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The message of the first failing check, NULL when all pass."""
    return F.coalesce(*[F.when(failed, F.lit(message)) for failed, message in checks], F.lit(None).cast("string"))


def _policy_values(element: Column) -> Column:
    """First pass over a policies element: each member decoded once."""
    fields = [X.is_object_at(element).alias("is_object")]
    for name in _POLICY_STRINGS:
        value = X.string_at(element, X.path(name))
        fields += [value.alias(name), X.wrong_type(element, X.path(name), value).alias("bad_" + name)]
    fields += [
        X.instant_at(element, X.path("nextRenewalDt")).alias("nextRenewalDt"),
        X.int_at(element, X.path("year")).alias("year"),
        X.int_at(element, X.path("value")).alias("value"),
    ]
    return F.struct(*fields)


def _policy_checked(values: Column) -> Column:
    """Second pass: the decoded element and what makes it invalid (NULL when
    it is fine), from the values of the first pass."""
    problem = _first_failure(
        [
            (~values["is_object"], "policies element is not an object"),
            (values["nextRenewalDt"].isNull(), "policies element nextRenewalDt is missing or not a date"),
            (values["year"].isNull(), "policies element year is missing or not an integer"),
            (values["value"].isNull(), "policies element value is missing or not an integer"),
        ]
        + [(values["bad_" + n], f"policies element {n} is not a string") for n in _POLICY_STRINGS]
    )
    policy = F.struct(*[values[f.name].alias(f.name) for f in POLICY_TYPE.fields])
    return F.struct(F.when(values["is_object"], policy).alias("policy"), problem.alias("problem"))


def decode_documents(docs: DataFrame, column: str = "doc") -> DataFrame:
    """Decode and check Extended JSON customer documents.

    Returns the raw text as ``doc``, the :data:`DOCUMENT_SCHEMA` columns
    (absent, null or wrongly typed members are NULL), ``_is_object`` (the
    text is a JSON object) and ``reason``, which is NULL exactly when the
    document is valid for the split into tables: an object id, a date
    ``yob``, an ``address`` object with an integer ``number``, a
    ``policies`` array whose elements are objects with a date
    ``nextRenewalDt`` and integer ``year`` and ``value``, and every other
    known member either absent, null or of its type.  Unknown members are
    ignored.  The text is parsed once per document and every member is
    decoded once.
    """
    parsed = docs.select(F.col(column).alias("doc"), X.parse_document(F.col(column)).alias("_v"))
    v = F.col("_v")
    roots = {n: X.string_at(v, X.path(n)) for n in _ROOT_STRINGS}
    address = {n: X.string_at(v, X.path("address", n)) for n in _ADDRESS_STRINGS}
    region = X.int_at(v, X.path("region"))
    cell = X.long_at(v, X.path("cell"))
    policies = F.transform(F.transform(X.elements_at(v, X.path("policies")), _policy_values), _policy_checked)

    stage = project_once(
        parsed,
        F.col("doc"),
        X.is_object_at(v).alias("_is_object"),
        X.object_id_at(v, X.path("_id")).alias("_id"),
        region.alias("region"),
        X.wrong_type(v, X.path("region"), region).alias("_bad_region"),
        *[roots[n].alias(n) for n in _ROOT_STRINGS],
        *[X.wrong_type(v, X.path(n), roots[n]).alias("_bad_" + n) for n in _ROOT_STRINGS],
        cell.alias("cell"),
        X.wrong_type(v, X.path("cell"), cell).alias("_bad_cell"),
        X.instant_at(v, X.path("yob")).alias("yob"),
        X.is_object_at(v, X.path("address")).alias("_address_is_object"),
        X.int_at(v, X.path("address", "number")).alias("_number"),
        *[address[n].alias("_a_" + n) for n in _ADDRESS_STRINGS],
        *[X.wrong_type(v, X.path("address", n), address[n]).alias("_bad_a_" + n) for n in _ADDRESS_STRINGS],
        policies.alias("_policies"),
    )
    address_record = F.when(
        F.col("_address_is_object"),
        F.struct(F.col("_number").alias("number"), *[F.col("_a_" + n).alias(n) for n in _ADDRESS_STRINGS]),
    )
    checks = [
        (~F.col("_is_object"), "document is not a JSON object"),
        (F.col("_id").isNull(), "_id is missing or not an object id"),
        (F.col("yob").isNull(), "yob is missing or not a date"),
        (~F.col("_address_is_object"), "address is missing or not an object"),
        (F.col("_number").isNull(), "address number is missing or not an integer"),
        (F.col("_policies").isNull(), "policies is missing or not an array"),
        (F.col("_bad_region"), "region is not a 32-bit integer"),
        (F.col("_bad_cell"), "cell is not a 64-bit integer"),
        *[(F.col("_bad_" + n), f"{n} is not a string") for n in _ROOT_STRINGS],
        *[(F.col("_bad_a_" + n), f"address {n} is not a string") for n in _ADDRESS_STRINGS],
    ]
    element_problem = F.get(
        F.filter(F.transform("_policies", lambda p: p["problem"]), lambda m: m.isNotNull()), 0
    )
    reason = F.coalesce(_first_failure(checks), element_problem)
    return stage.select(
        "doc",
        "_id",
        "region",
        "firstname",
        "lastname",
        "cell",
        "email",
        "yob",
        "gender",
        address_record.alias("address"),
        F.transform("_policies", lambda p: p["policy"]).alias("policies"),
        "_is_object",
        reason.alias(REASON),
    )


def scanned(decoded: DataFrame) -> DataFrame:
    """Decoded rows whose text is a JSON object, in :data:`DOCUMENT_SCHEMA`."""
    return decoded.where("_is_object").select(*DOCUMENT_SCHEMA.names)


def valid(decoded: DataFrame) -> DataFrame:
    """Only the valid documents."""
    return decoded.where(F.col(REASON).isNull())


def invalid(decoded: DataFrame) -> DataFrame:
    """The invalid documents with their raw text and reason."""
    return decoded.where(F.col(REASON).isNotNull()).select(
        F.col("_id").alias("customerid"), "doc", REASON
    )


def validation(decoded: DataFrame) -> DataFrame:
    """Per document: its customer id, whether it is valid, and why not."""
    return decoded.select(
        F.col("_id").alias("customerid"), F.col(REASON).isNull().alias("valid"), REASON
    )


def customers(documents: DataFrame) -> DataFrame:
    """The ``customers`` table: root fields, integers widened, ``yob`` as text."""
    rows = extract_root(
        documents,
        F.col("_id"),
        ["region", "firstname", "lastname", "cell", "email", table_instant_text(F.col("yob")).alias("yob"), "gender"],
        "customerid",
    )
    return conform(rows, CUSTOMERS_SCHEMA)


def addresses(documents: DataFrame) -> DataFrame:
    """The ``addresses`` table: the address record flattened, with the id."""
    return conform(flatten_struct(documents, F.col("_id"), "address", "customerid"), ADDRESSES_SCHEMA)


def policies(documents: DataFrame) -> DataFrame:
    """The ``policies`` table: one row per policies element, with the id."""
    rows = unnest_array(documents, F.col("_id"), "policies", "customerid")
    return conform(rows, POLICIES_SCHEMA, {"nextRenewalDt": table_instant_text(F.col("nextRenewalDt"))})


TABLE_BUILDERS = {"customers": customers, "addresses": addresses, "policies": policies}


def policy_summary(documents: DataFrame) -> DataFrame:
    """Per document: number of policies, their total value and the earliest
    renewal (NULL when there is none)."""
    values = F.transform("policies", lambda p: p["value"].cast("bigint"))
    return documents.select(
        F.col("_id").alias("customerid"),
        F.size("policies").cast("bigint").alias("n_policies"),
        F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("total_value"),
        F.array_min(F.transform("policies", lambda p: p["nextRenewalDt"])).alias("first_renewal"),
    )
