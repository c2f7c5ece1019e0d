"""Export files added to the stored logs, each once."""

import csv
import io
from collections import Counter

import pytest

from riskweave.plans import growing_logs, pipelines
from riskweave.sources.schemas import SCHEMAS
from riskweave.sources.tables import read_table


def add(spark, root, *files):
    growing_logs.add_files(spark.createDataFrame(files, "file_id long, log string, content string"), str(root))
    return {log: growing_logs.added_rows(spark, str(root), log) for log in growing_logs.LOGS}


# The files are made up for these tests.
FIRST = (1, "op_log", 'day,uid,device2,extra\n3.0,7,"KELVO ""X"", 2",1\n3.0,7,"KELVO ""X"", 2",1\nsoon,NA,null,2\n')
SECOND = (2, "tx_log", "uid,split,trans_amt,day\r\n8,test,100,31\r\n")


def test_each_file_once(spark, tmp_path):
    rows = add(spark, tmp_path, FIRST, FIRST)
    assert Counter((r.uid, r.day, r.device2, r.split) for r in rows["op_log"].collect()) == {(7, 3, 'KELVO "X", 2', None): 2, (None, None, None, None): 1}
    assert rows["op_log"].schema.simpleString() == SCHEMAS["op_log"].simpleString() and rows["tx_log"].count() == 0
    for _ in range(2):
        rows = add(spark, tmp_path, FIRST, SECOND, (3, "op_log", "uid,day\n"), (4, None, "uid\n1\n"), (5, "op_log", None))
        assert rows["op_log"].count() == 3
        assert [(r.uid, r.split, r.trans_amt, r.day) for r in rows["tx_log"].collect()] == [(8, "test", 100, 31)]
    # The same text under another number is another file.
    assert add(spark, tmp_path, (9, *FIRST[1:]))["op_log"].count() == 6


def test_interrupted_and_simultaneous_runs(spark, tmp_path, monkeypatch):
    writes = growing_logs.export_rows

    def stops(exports, schema, keep):
        if schema == SCHEMAS["tx_log"]:
            raise InterruptedError
        return writes(exports, schema, keep)

    monkeypatch.setattr(growing_logs, "export_rows", stops)
    with pytest.raises(InterruptedError):
        add(spark, tmp_path, FIRST, SECOND)
    assert growing_logs.added_rows(spark, str(tmp_path), "op_log").count() == 0
    monkeypatch.undo()
    assert add(spark, tmp_path, FIRST, SECOND)["op_log"].count() == 3
    # A run that began before the other had ended does not know its files.
    known = growing_logs.added_files
    monkeypatch.setattr(growing_logs, "added_files", lambda spark, root: known(spark, root).limit(0))
    add(spark, tmp_path, FIRST)
    monkeypatch.undo()
    assert growing_logs.added_rows(spark, str(tmp_path), "op_log").count() == 3


def test_days_of_both_logs(spark, small_dir):
    counts, users = Counter(), {}
    number = lambda text: None if text in ("", "NA", "null", "nan") else int(float(text))
    for log in growing_logs.LOGS:
        rows = [(r.split, r.day, r.uid, 0) for r in read_table(spark, small_dir, log).select("split", "day", "uid").collect()]
        for r in spark.read.parquet(f"{small_dir}/log_exports.parquet").filter(f"log = '{log}'").collect():
            rows += [(line["split"], number(line["day"]), number(line["uid"]), 1) for line in csv.DictReader(io.StringIO(r.content))]
        for split, day, uid, new in rows:
            counts[log, split, day, new] += 1
            users.setdefault((log, split, day), set()).add(uid)
    for _ in range(2):
        found = pipelines.append_log_exports(spark, small_dir).collect()
        assert {(r.log, r.split, r.day): (r.old_rows, r.new_rows, r.n_users) for r in found} == {
            k: (counts[*k, 0], counts[*k, 1], len(v - {None})) for k, v in users.items()}
        assert len(found) == len(users)
