from pathlib import Path

import duckdb
import pytest

from riskweave.llm import filter_audit
from tests.compare import compare
from tests.llm.rows import documents

EXPECTED = Path(filter_audit.__file__).parent / "sql/filter_audit.sql"
LONG = " ".join(f"word{i}" for i in range(250))
TEXTS = [LONG, LONG, LONG + " $", LONG.upper(), "one two " * 150, "one two " * 150 + "|", "short", "short", "", None, None, " \t\n", "ÀÉ A B", "a&b" * 100_000, "x"]


def rows(spark, texts=TEXTS):
    docs = documents(spark, list(enumerate(texts)))
    return docs.selectExpr("doc_id", "text", "case doc_id % 3 when 0 then 'en' when 1 then 'de' end as lang", "'x' as part", "1 as mask", "true as good")


def labels(spark, n=len(TEXTS)):
    return spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(0, n, 2)], "doc_id long, quality int, toxic int").selectExpr("*", "'y' as id")


def test_matches_expected_sql(spark):
    con = duckdb.connect()
    for name, df in (("documents", rows(spark)), ("labels", labels(spark))):
        con.register(name, df.toArrow())
    found = filter_audit.audit_orders(filter_audit.failure_cells(rows(spark), labels(spark)))
    same, message = compare(found, con, EXPECTED.read_text())
    assert same, message
    assert found.count() == 3 * 120 * 5


def test_no_documents_and_no_labels(spark):
    assert filter_audit.audit_orders(filter_audit.failure_cells(rows(spark).limit(0), labels(spark))).count() == 0
    found = filter_audit.audit_orders(filter_audit.failure_cells(rows(spark), labels(spark).limit(0)))
    assert found.filter("good_lost + toxic_lost > 0").count() == 0


def test_copies_among_repeated_and_missing_identifiers(spark):
    docs = documents(spark, [(None, "same"), (None, "same"), (4, "same"), (4, "same"), (9, "same"), (None, "other"), (None, "other")])
    cells = filter_audit.failure_cells(docs, labels(spark)).filter("documents > 0").collect()
    assert sum(r.documents for r in cells if r.mask & filter_audit.COPY) == 3
    assert sum(r.documents for r in cells) == 7


@pytest.mark.parametrize("filters", ["AB", "ABC"])
def test_fewer_filters(spark, filters):
    cells = spark.createDataFrame([("", 0, 5, 0, 0), ("", 1, 3, 1, 0), ("", 3, 2, 0, 2)], "part string, mask int, documents long, good long, toxic long")
    found = {(r.filter_order, r.step): r for r in filter_audit.audit_orders(cells, filters).collect()}
    assert found[filters, 1].removed == 5 and found[filters, 2].removed == 0 and found[filters, 2].redundant == 2
    assert found[filters[::-1], len(filters)].unique_fails == 3
