"""Insurance jobs over a folder holding the ``policy_docs`` collection export.

The collection is one table of Extended JSON texts in a ``doc`` column.  Each
function takes a session and the folder and returns a DataFrame.  Jobs that
write take their targets as arguments and default to a fresh folder under the
session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions import extjson as X
from docweave.functions.dates import table_instant_text, utc_month
from docweave.operators.nest import embed_many
from docweave.operators.unnest import fan_out
from docweave.plans import insurance as I
from docweave.session import cut_lineage, fresh_path, run_together
from docweave.sources import store
from docweave.sources.keyed import merge_keyed

COLLECTION = "policy_docs"


def read_collection(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """The raw document texts, one per row, in column ``doc``.

    ``fmt="text"`` reads JSON Lines files instead of a table.  Every split
    of the source is read; nothing is skipped or de-duplicated.
    """
    if fmt == "text":
        docs = spark.read.schema("value STRING").text(base).select(F.col("value").alias("doc"))
    else:
        docs = spark.read.schema("doc STRING").format(fmt).load(f"{base.rstrip('/')}/{COLLECTION}.{fmt}")
    return docs


def decoded(spark: SparkSession, base: str) -> DataFrame:
    return I.decode_documents(read_collection(spark, base))


def valid_documents(spark: SparkSession, base: str) -> DataFrame:
    return I.valid(decoded(spark, base))


# Reading documents -----------------------------------------------------------


def scan_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every JSON object of the collection decoded into the document schema."""
    return I.scanned(decoded(spark, base))


def validate_documents(spark: SparkSession, base: str, rejects_root: str | None = None) -> DataFrame:
    """Every document with its customer id, validity and reason.  The invalid
    ones are written to ``rejects`` with their raw text."""
    checked = decoded(spark, base)
    store.replace(I.invalid(checked), store.Target("parquet", f"{rejects_root or fresh_path(spark, 'invalid')}/rejects"))
    return I.validation(checked)


def invalid_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents set aside, with raw text and reason."""
    return I.invalid(decoded(spark, base))


def object_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every document text with its lower-case hex customer id."""
    docs = read_collection(spark, base)
    return docs.select("doc", X.object_id_at(X.parse_document(F.col("doc")), X.path("_id")).alias("customerid"))


def typed_root_fields(spark: SparkSession, base: str) -> DataFrame:
    """Strictly typed root fields of every JSON object document, with a flag
    for members present with an unreadable type."""
    docs = read_collection(spark, base).select(X.parse_document(F.col("doc")).alias("_v"))
    v = F.col("_v")
    values = {
        "oid": ("_id", X.object_id_at(v, X.path("_id"))),
        "region": ("region", X.plain_int_at(v, X.path("region"))),
        "cell": ("cell", X.long_at(v, X.path("cell"))),
        "yob": ("yob", X.instant_at(v, X.path("yob"))),
        "n_policies": ("policies", F.size(X.elements_at(v, X.path("policies"))).cast("int")),
    }
    wrong = F.lit(False)
    for key, value in values.values():
        wrong = wrong | X.wrong_type(v, X.path(key), value)
    return docs.where(X.is_object_at(v)).select(
        *[value.alias(name) for name, (_, value) in values.items()], wrong.alias("wrong_type")
    )


def birth_instants(spark: SparkSession, base: str) -> DataFrame:
    """Valid customers' birth instants with their table text form."""
    docs = valid_documents(spark, base)
    return docs.select(F.col("_id").alias("customerid"), "yob", table_instant_text(F.col("yob")).alias("yob_text"))


# Tables ------------------------------------------------------------------------


def extract_customers(spark: SparkSession, base: str) -> DataFrame:
    """The customers rows of the valid documents."""
    return I.customers(valid_documents(spark, base))


def flatten_addresses(spark: SparkSession, base: str) -> DataFrame:
    """The addresses rows of the valid documents."""
    return I.addresses(valid_documents(spark, base))


def unnest_policies(spark: SparkSession, base: str) -> DataFrame:
    """The policies rows of the valid documents, one per element."""
    return I.policies(valid_documents(spark, base))


def conform_schema(spark: SparkSession, base: str) -> DataFrame:
    """Every decoded JSON object (valid or not) fitted to the customers table."""
    return I.customers(scan_documents(spark, base))


def warehouse(root: str, name: str) -> store.Target:
    """Table ``name`` of the ``policydata`` dataset under ``root``."""
    return store.warehouse_table(root, "policydata", name)


def _without_valid_text(documents: DataFrame) -> DataFrame:
    """Decoded documents with the raw text of invalid ones only."""
    return documents.withColumn("doc", F.when(F.col(I.REASON).isNotNull(), F.col("doc")))


def write_customer_tables(
    documents: DataFrame,
    warehouse_root: str,
    rejects_root: str | None = None,
    on_error: str = "quarantine",
    write: Callable[[DataFrame, store.Target], None] = store.replace,
) -> dict[str, store.Target]:
    """Split decoded documents into the three tables and replace them.

    The documents are decoded and validated in full, and materialised once
    in the checkpoint folder, before the first table is replaced; the three
    tables are then derived from that one read and written together.
    Invalid documents never reach a table.  ``on_error`` says what else
    happens to them: ``quarantine`` (default) puts them into ``rejects``
    with raw text and reason, in place of those of an earlier run, ``drop`` leaves them out, and ``fail`` stops
    the job before any table is touched, with the first reason in the error.
    ``write`` replaces one table; with
    :func:`docweave.sources.keyed.replace_keyed` the tables can
    later be merged with new exports.
    """
    checked = cut_lineage(_without_valid_text(documents))
    if on_error == "fail":
        bad = I.invalid(checked).select("customerid", "reason").take(1)
        if bad:
            raise ValueError(f"invalid customer document {bad[0]['customerid']}: {bad[0]['reason']}")
    elif on_error == "quarantine":
        store.replace(I.invalid(checked), store.Target("parquet", f"{rejects_root or warehouse_root}/rejects"))
    elif on_error != "drop":
        raise ValueError(f"unknown error policy: {on_error}")
    tables = fan_out(I.valid(checked), I.TABLE_BUILDERS)
    targets = {name: warehouse(warehouse_root, name) for name in tables}

    run_together(*[lambda n=n: write(tables[n], targets[n]) for n in tables])
    return targets


def customer_tables(spark: SparkSession, base: str, warehouse_root: str | None = None) -> DataFrame:
    """Replace the customers, addresses and policies tables from the
    collection; return the policies table as written."""
    root = warehouse_root or fresh_path(spark, "warehouse")
    targets = write_customer_tables(decoded(spark, base), root)
    return store.read(spark, targets["policies"], I.POLICIES_SCHEMA)


def customer_tables_strict(spark: SparkSession, base: str, warehouse_root: str | None = None) -> DataFrame:
    """As :func:`customer_tables`, but only when every document is valid;
    otherwise raise and leave the tables untouched."""
    root = warehouse_root or fresh_path(spark, "warehouse")
    targets = write_customer_tables(decoded(spark, base), root, on_error="fail")
    return store.read(spark, targets["policies"], I.POLICIES_SCHEMA)


def fan_out_tables(spark: SparkSession, base: str, warehouse_root: str | None = None) -> DataFrame:
    """Write the three tables from one read of the collection and report
    each table's row count."""
    root = warehouse_root or fresh_path(spark, "warehouse")
    targets = write_customer_tables(decoded(spark, base), root)
    parts = [
        store.read(spark, target, I.TABLE_SCHEMAS[name]).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows"
        )
        for name, target in targets.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def sink_table_overwrite(spark: SparkSession, base: str, target: store.Target | None = None) -> DataFrame:
    """Replace the rows of a policies table (created if missing) and return
    its content."""
    target = target or warehouse(fresh_path(spark, "warehouse"), "policies")
    store.replace(unnest_policies(spark, base), target)
    return store.read(spark, target, I.POLICIES_SCHEMA)


def nest_tables(customers: DataFrame, addresses: DataFrame, policies: DataFrame) -> DataFrame:
    """One nested customer document per distinct ``customerid`` rebuilt from
    the three tables: the customers columns, ``address`` and ``policies``.

    An id held by several documents keeps one customers row and one address
    (any of them) and all of its policies.
    """
    one_customer = customers.groupBy("customerid").agg(
        F.any_value(F.struct(*[c for c in customers.columns if c != "customerid"])).alias("_c")
    )
    one_address = addresses.groupBy("customerid").agg(
        F.any_value(F.struct(*[c for c in addresses.columns if c != "customerid"])).alias("address")
    ).withColumnRenamed("customerid", "_address_key")
    rows = one_customer.join(one_address, one_customer["customerid"] == one_address["_address_key"], "left")
    rows = rows.select("customerid", "_c.*", "address")
    element_fields = [c for c in policies.columns if c != "customerid"]
    return embed_many(rows, policies, "customerid", "policies", fields=element_fields)


def nest_customer_tables(spark: SparkSession, base: str, warehouse_root: str | None = None) -> DataFrame:
    """Write the three tables, then rebuild the nested customer documents
    from what was written."""
    root = warehouse_root or fresh_path(spark, "warehouse")
    targets = write_customer_tables(decoded(spark, base), root)
    tables = {n: store.read(spark, t, I.TABLE_SCHEMAS[n]) for n, t in targets.items()}
    return nest_tables(tables["customers"], tables["addresses"], tables["policies"])


# Reports -----------------------------------------------------------------------


def customer_policy_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per valid document: policy count, total value and earliest renewal."""
    return I.policy_summary(valid_documents(spark, base))


def policy_value_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Customers, policies and insured value per address state."""
    docs = valid_documents(spark, base)
    values = F.transform("policies", lambda p: p["value"].cast("bigint"))
    per_document = docs.select(
        F.col("address.state").alias("state"),
        F.size("policies").cast("bigint").alias("n"),
        F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("v"),
    )
    return per_document.groupBy("state").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("n").alias("policies"), F.sum("v").alias("total_value")
    )


def renewals_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Policies and their total value per UTC renewal month."""
    docs = valid_documents(spark, base).select(F.inline("policies"))
    return docs.groupBy(utc_month(F.col("nextRenewalDt")).alias("month")).agg(
        F.count(F.lit(1)).alias("policies"), F.sum(F.col("value").cast("bigint")).alias("total_value")
    )


# Merging a new export ------------------------------------------------------------


def upsert_tables(spark: SparkSession, warehouse_root: str, new_documents: DataFrame) -> dict[str, store.Target]:
    """Merge a new export of raw documents (column ``doc``) into the three
    tables under ``warehouse_root``, which must have been written with
    ``write=keyed.replace_keyed``.

    Every customer id held by a valid new document has all of its rows in
    all three tables replaced by the new document's rows; other customers
    keep theirs, and only the buckets of the new customers are written.
    Invalid new documents are added to ``rejects``, unless they are there
    already, and replace nothing.  A rerun changes nothing.
    """
    checked = cut_lineage(_without_valid_text(I.decode_documents(new_documents)))
    rejects = store.Target("parquet", f"{warehouse_root}/rejects")
    known = store.read(spark, rejects).select("doc").distinct()
    store.append(cut_lineage(I.invalid(checked).join(known, "doc", "left_anti")), rejects)
    incoming = I.valid(checked)
    ids = incoming.select(F.col("_id").alias("customerid"))
    targets = {name: warehouse(warehouse_root, name) for name in I.TABLE_BUILDERS}
    run_together(*[lambda n=n, build=build: merge_keyed(build(incoming), ids, targets[n]) for n, build in I.TABLE_BUILDERS.items()])
    return targets
