import hashlib
from collections import defaultdict

import pytest

from riskweave.llm.exact_copies import digests, find_copies, merge_runs
from tests.llm.rows import ODD_TEXTS, documents


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_against_grouping_in_memory(spark, keep):
    rows = ODD_TEXTS + [(100 + i, "The same text" if i % 3 else "THE SAME TEXT") for i in range(300)]
    groups = defaultdict(list)
    lower = lambda text: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for i, text in rows:
        groups[lower(text)].append(i)
    found = find_copies(documents(spark, rows).repartition(40), keep=keep).collect()
    assert len(found) == len(rows)
    by_digest = defaultdict(list)
    for r in found:
        by_digest[r.text_sha256].append(r)
    assert len(by_digest) == len(groups)
    for text, ids in groups.items():
        same = by_digest[hashlib.sha256(text.encode()).hexdigest()]
        known = [i for i in ids if i is not None]
        assert {r.keep_id for r in same} == {(max if keep == "largest" else min)(known) if known else None}
        assert {r.group_size for r in same} == {len(ids)}
        assert sum(r.kept for r in same) == 1


def test_accents_differ_and_empty_table(spark):
    assert sum(r.kept for r in find_copies(documents(spark, [(1, "É"), (2, "é")])).collect()) == 2
    assert find_copies(documents(spark, [])).count() == 0


def test_runs_merge_over_several_rounds(spark):
    # 300 runs take three rounds; one text is in all of them, and entries go on from one Arrow batch to the next.
    texts = [(i, "hot" if i % 3 else f"text {i % 900}") for i in range(6000)]
    rows = digests(documents(spark, texts).repartition(300))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = merge_runs(rows).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = defaultdict(list)
    for i, text in texts:
        expected[hashlib.sha256(text.encode()).digest()].append(i)
    assert {bytes(r.digest): (r.keep_id, r.copies) for r in found} == {d: (max(ids), len(ids)) for d, ids in expected.items()}
    assert len(found) == len(expected)
