"""Client documents on a hand-written bank: golden output and dirty lines."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from docweave.plans import bank, bank_jobs
from docweave.plans.bank import BankTables
from tests.helpers import canonical, write_exports

# A small bank, written for the test.  Clients 1 and 2 share account 100,
# client 3 has no disposition, client 4 points at a missing account, client
# 5 has two cards and an account without children; account 102 and loan 31
# have no parent.
GOLDEN = {
    "fin_client": ["1\t1970-12-13\tF\t18", "2\t1945-02-04\tM\t1", "3\t1940-10-09\tF\t1", "4\t1956-12-01\tM\t5",
                   "5\t1960-07-03\tF\t5"],
    "fin_disp": ["11\t1\t100\tO", "12\t2\t100\tD", "14\t4\t999\tO", "15\t5\t101\tO"],
    "fin_card": ["21\t11\tG\t1998-10-16", "22\t15\tC\t1997-01-05", "23\t15\tJ\t1998-03-13"],
    "fin_account": ["100\t18\t1995-03-24\tM", "101\t5\t1993-02-26\tW", "102\t1\t1996-02-21\tM"],
    "fin_loan": ["30\t100\t1996-01-05\t24000\t24\t1000\tA", "31\t777\t1996-04-29\t12000\t12\t1000\tB"],
    "fin_order": ["40\t100\tYZ\t87144583\t2452.5\tHH"],
    "fin_trans": ["51\t100\t1995-04-13\t-200\t800\tD\tREM\tHH\tYZ\t87144583",
                  "50\t100\t1995-03-24\t1000\t1000\tC\tCIC\t\t\t0"],
}

_ACCOUNT_100 = {
    "account_id": 100, "district_id": 18, "create_Date": "Mar 24, 1995 12:00:00 AM", "frequency": "M",
    "loan": [{"loan_id": 30, "account_id": 100, "granted_date": "Jan 5, 1996 12:00:00 AM", "amount": 24000.0,
              "duration": 24, "payments": 1000.0, "status": "A"}],
    "order": [{"order_id": 40, "account_id": 100, "bank_to": "YZ", "account_to": 87144583, "amount": 2452.5,
               "category": "HH"}],
    "transaction": [
        {"transaction_id": 50, "account_id": 100, "trans_date": "Mar 24, 1995 12:00:00 AM", "amount": 1000.0,
         "balance": 1000.0, "trans_type": "C", "operation": "CIC", "category": "", "other_bank_id": "",
         "other_account_id": 0},
        {"transaction_id": 51, "account_id": 100, "trans_date": "Apr 13, 1995 12:00:00 AM", "amount": -200.0,
         "balance": 800.0, "trans_type": "D", "operation": "REM", "category": "HH", "other_bank_id": "YZ",
         "other_account_id": 87144583},
    ],
}
_ACCOUNT_101 = {"account_id": 101, "district_id": 5, "create_Date": "Feb 26, 1993 12:00:00 AM", "frequency": "W",
                "loan": [], "order": [], "transaction": []}

EXPECTED = [
    {"client_id": 1, "district_id": 18, "gender": "F", "birth_date": "Dec 13, 1970 12:00:00 AM",
     "account": _ACCOUNT_100, "disp": {"disp_id": 11, "client_id": 1, "account_id": 100, "disp_type": "O"},
     "card": {"card_id": 21, "disp_id": 11, "card_type": "G", "issued_date": "Oct 16, 1998 12:00:00 AM"}},
    {"client_id": 2, "district_id": 1, "gender": "M", "birth_date": "Feb 4, 1945 12:00:00 AM",
     "account": _ACCOUNT_100, "disp": {"disp_id": 12, "client_id": 2, "account_id": 100, "disp_type": "D"},
     "card": {}},
    {"client_id": 3, "district_id": 1, "gender": "F", "birth_date": "Oct 9, 1940 12:00:00 AM", "disp": {},
     "card": {}},
    {"client_id": 4, "district_id": 5, "gender": "M", "birth_date": "Dec 1, 1956 12:00:00 AM",
     "disp": {"disp_id": 14, "client_id": 4, "account_id": 999, "disp_type": "O"}, "card": {}},
    {"client_id": 5, "district_id": 5, "gender": "F", "birth_date": "Jul 3, 1960 12:00:00 AM",
     "account": _ACCOUNT_101, "disp": {"disp_id": 15, "client_id": 5, "account_id": 101, "disp_type": "O"},
     "card": {"card_id": 22, "disp_id": 15, "card_type": "C", "issued_date": "Jan 5, 1997 12:00:00 AM"}},
    {"client_id": 5, "district_id": 5, "gender": "F", "birth_date": "Jul 3, 1960 12:00:00 AM",
     "account": _ACCOUNT_101, "disp": {"disp_id": 15, "client_id": 5, "account_id": 101, "disp_type": "O"},
     "card": {"card_id": 23, "disp_id": 15, "card_type": "J", "issued_date": "Mar 13, 1998 12:00:00 AM"}},
]


def _json_documents(spark, folder):
    texts = bank_jobs.export_client_documents(spark, folder, f"{folder}/out").select("json").collect()
    return [json.loads(r[0]) for r in texts]


def _key(doc):
    return json.dumps(canonical(doc), sort_keys=True)


def test_golden_client_documents(spark, scratch):
    write_exports(spark, scratch, GOLDEN)
    docs = _json_documents(spark, scratch)
    assert sorted(map(_key, docs)) == sorted(map(_key, EXPECTED))


def test_document_keys_keep_their_order(spark, scratch):
    write_exports(spark, scratch, GOLDEN)
    first = next(d for d in _json_documents(spark, scratch) if d["client_id"] == 1)
    assert list(first) == ["client_id", "district_id", "gender", "birth_date", "account", "disp", "card"]
    assert list(first["account"]) == ["account_id", "district_id", "create_Date", "frequency", "loan", "order",
                                      "transaction"]
    assert list(first["account"]["transaction"][0])[:3] == ["transaction_id", "account_id", "trans_date"]


def test_profile_from_sizes_equals_profile_from_documents(spark, scratch):
    write_exports(spark, scratch, GOLDEN)
    tables = BankTables.from_exports(spark, scratch)
    from_sizes = bank.profile_from_sizes(bank.document_sizes(tables)).collect()
    from_documents = bank.profile_documents(bank.client_documents(tables)).collect()
    assert sorted(map(tuple, from_sizes), key=repr) == sorted(map(tuple, from_documents), key=repr)
    row = next(r for r in from_sizes if r.client_id == 1)
    assert (row.n_loans, row.n_orders, row.n_transactions, row.amount_cents) == (1, 1, 2, 80000)


def test_profile_paths_agree_on_real_exports(spark, sf001):
    tables = BankTables.from_exports(spark, sf001)
    from_sizes = bank.profile_from_sizes(bank.document_sizes(tables))
    from_documents = bank.profile_documents(bank.client_documents(tables, sort=False))
    assert from_sizes.exceptAll(from_documents).count() == 0
    assert from_documents.exceptAll(from_sizes).count() == 0


# Dirty lines, each added to the golden bank on its own; made up for the test.
def _with(table, *lines):
    tables = {k: list(v) for k, v in GOLDEN.items()}
    tables[table] = tables.get(table, []) + list(lines)
    return tables


def _rejects(spark, folder):
    return [(r.source, r.line, r.reason) for r in bank_jobs.rejected_lines(spark, folder).collect()]


def test_dirty_lines_are_rejected_with_reasons(spark, scratch):
    tables = _with("fin_client", "client_id\tbirth_date\tgender\tdistrict_id", "")
    tables["fin_district"] = ["1\tNevo\tNorth\t1200\t1\t2\t3\t4\t5\t39.3\t12144\t?\t5.29\t113\t34477\t87816",
                              "2\tRik\tWest\t82396\t12\t24\t13\t1\t1\t73.2\t8041\t4.75\t1.59\t158\t45184"]
    tables["fin_order"] = GOLDEN["fin_order"] + ["41\t100\tAB\t1234\t10.0\t"]
    tables["fin_trans"] = GOLDEN["fin_trans"] + ["52\t100\t1995-05-01\t5\t805\tC\tCIC\t\t\t"]
    tables["fin_loan"] = GOLDEN["fin_loan"] + ["32\t100\t1996-01-05\t1\t 12 \t1\tA", "33\t100\t1996-01-05\t1\t1.0\t1\tA",
                                              "34\t100\t1996-01-05\t1\t2147483648\t1\tA",
                                              "35\t100\t1996-01-05\tNaN\t12\t1\tA"]
    write_exports(spark, scratch, tables)
    got = sorted(_rejects(spark, scratch))
    assert got == sorted([
        ("fin_client", "client_id\tbirth_date\tgender\tdistrict_id", "client_id"),
        ("fin_client", "", "short"),
        ("fin_district", tables["fin_district"][0], "unemployment_rate95"),
        ("fin_district", tables["fin_district"][1], "short"),
        ("fin_order", "41\t100\tAB\t1234\t10.0\t", "short"),
        ("fin_trans", "52\t100\t1995-05-01\t5\t805\tC\tCIC\t\t\t", "short"),
        ("fin_loan", "32\t100\t1996-01-05\t1\t 12 \t1\tA", "duration"),
        ("fin_loan", "33\t100\t1996-01-05\t1\t1.0\t1\tA", "duration"),
        ("fin_loan", "34\t100\t1996-01-05\t1\t2147483648\t1\tA", "duration"),
        ("fin_loan", "35\t100\t1996-01-05\tNaN\t12\t1\tA", "amount"),
    ])
    # The documents are still the golden ones: nothing malformed leaks in.
    assert sorted(map(_key, _json_documents(spark, scratch))) == sorted(map(_key, EXPECTED))


def test_malformed_cards_do_not_duplicate_clients(spark, scratch):
    write_exports(spark, scratch, _with("fin_card", "x\t11\tG\t1998-10-16", "24\tbad\tG\t1998-10-16"))
    client_3 = [d for d in _json_documents(spark, scratch) if d["client_id"] == 3]
    assert client_3 == [EXPECTED[2]]


def test_lenient_values_and_repeats(spark, scratch):
    loans = ["32\t101\t1993-1-5\t 1e3 \t12\t1.5d\tA", "33\t101\t1993-02-30\t1\t12\t1\tB\textra",
             "34\t101\t1993-00-00 10:00:00\t1\t12\t1\tC", "34\t101\t1993-00-00 10:00:00\t1\t12\t1\tC"]
    write_exports(spark, scratch, _with("fin_loan", *loans))
    loaded = bank_jobs.load_loans(spark, scratch).where(F.col("account_id") == 101).orderBy("loan_id").collect()
    assert [(r.loan_id, str(r.granted_date), r.amount, r.payments) for r in loaded] == [
        (32, "1993-01-05", 1000.0, 1.5), (33, "1993-03-02", 1.0, 1.0), (34, "1992-11-30", 1.0, 1.0),
        (34, "1992-11-30", 1.0, 1.0),
    ]
    client_5 = [d for d in _json_documents(spark, scratch) if d["client_id"] == 5]
    assert all(len(d["account"]["loan"]) == 4 for d in client_5)


def test_error_policies(spark, scratch):
    from docweave.plans.bank import LOAN
    from docweave.sources.delimited import load_delimited

    write_exports(spark, scratch, _with("fin_loan", "bad line"))
    assert load_delimited(spark, scratch, LOAN, on_error="drop").rejects.count() == 0
    assert load_delimited(spark, scratch, LOAN, on_error="quarantine").rejects.count() == 1
    import pytest

    with pytest.raises(Exception, match="malformed line in fin_loan"):
        load_delimited(spark, scratch, LOAN, on_error="fail").good.collect()


def test_nullable_last_column_keeps_orders_without_category(spark, scratch):
    from docweave.plans.bank import ORDER
    from docweave.sources.delimited import TableSpec, load_delimited

    write_exports(spark, scratch, _with("fin_order", "41\t100\tAB\t1234\t10.0\t"))
    lenient = TableSpec(ORDER.name, ORDER.columns, nullable=frozenset({"category"}))
    rows = load_delimited(spark, scratch, lenient).good.orderBy("order_id").collect()
    assert [(r.order_id, r.category) for r in rows] == [(40, "HH"), (41, None)]


def test_unnesting_documents_equals_the_join(spark, sf001):
    tables = BankTables.from_exports(spark, sf001)
    from_documents = bank.unnest_transactions(bank.client_documents(tables, sort=False))
    from_join = bank.document_transactions(tables)
    assert from_documents.exceptAll(from_join).count() == 0
    assert from_join.exceptAll(from_documents).count() == 0


def test_account_documents_carry_all_three_lists(spark, scratch):
    write_exports(spark, scratch, GOLDEN)
    docs = {r.account_id: json.loads(r.json) for r in bank_jobs.account_documents(spark, scratch).collect()}
    assert canonical(docs[100]) == canonical(_ACCOUNT_100)
    assert docs[101] == _ACCOUNT_101
    assert docs[102]["loan"] == [] and set(docs) == {100, 101, 102}


def test_sink_client_documents_reads_back_what_was_written(spark, scratch):
    write_exports(spark, scratch, GOLDEN)
    written = bank_jobs.sink_client_documents(spark, scratch, f"{scratch}/store")
    assert written.count() == 6
    assert written.where("account IS NULL").count() == 2
    assert written.where("disp.disp_id IS NULL").count() == 1


def test_other_separators(spark, scratch):
    from docweave.plans.bank import LOAN
    from docweave.sources.delimited import TableSpec, parse_lines

    spec = TableSpec(LOAN.name, LOAN.columns, sep="|")
    lines = spark.createDataFrame([("30|100|1996-01-05|24000|24|1000|A",), ("31|100|1996-01-05|1|2|3|",)], "line STRING")
    loaded = parse_lines(lines, spec)
    assert [tuple(r)[:2] for r in loaded.good.collect()] == [(30, 100)]
    assert [r.reason for r in loaded.rejects.collect()] == ["short"]


def test_a_missing_line_is_short(spark):
    from docweave.plans.bank import LOAN
    from docweave.sources.delimited import parse_lines

    lines = spark.createDataFrame([(None,), ("",)], "line STRING")
    assert sorted(r.reason for r in parse_lines(lines, LOAN).rejects.collect()) == ["short", "short"]
