"""Types found for CSV columns that nobody declared."""

from riskweave.plans import pipelines


def test_first_type_that_fits_all_values(spark, tmp_path):
    # Made-up fields; each column's first value alone would suggest another type in some cases.
    columns = {
        "whole": (["102.0", "-7", "NA"], "bigint", 2), "large": (["9223372036854775807", "1", ""], "bigint", 2),
        "too_large": (["9223372036854775808", "1", "1"], "double", 3), "part": (["1", "2.5", "nan"], "double", 2),
        "zeros": (["12", "007", "5"], "string", 3), "time": (["07:15:00", "null", "null"], "string", 1),
        "moment": (["2026-03-01T10:08:08Z", "2026-03-01T10:08:08.879633Z", "NA"], "timestamp", 2),
        "no_month": (["2026-13-01T10:08:08Z", "NA", "NA"], "string", 1), "none": (["NA", "", "nan"], "string", 0),
        "spaced": ([" 1", "2", "3"], "string", 3), "quoted": (['"a, ""b"""', '"NA"', "Null"], "string", 2), "signed": (["+1", "1", "1"], "string", 3),
    }
    names = list(columns)
    lines = [",".join(columns[n][0][i] for n in names) for i in range(3)]
    turned = [",".join(columns[n][0][i] for n in reversed(names)) for i in range(3)]
    texts = [(1, "op_log", ",".join(names) + "\n" + "\n".join(lines[:2]) + "\n"), (2, "op_log", ",".join(reversed(names)) + "\n" + turned[2] + "\n"),
             (3, "tx_log", "only,header\n")]
    spark.createDataFrame(texts, "file_id long, log string, content string").write.parquet(f"{tmp_path}/log_exports.parquet")
    found = {(r.log, r.attr): (r.type, r.n_values) for r in pipelines.infer_csv_types(spark, str(tmp_path)).collect()}
    assert found == {("op_log", n): (kind, count) for n, (_, kind, count) in columns.items()} | {("tx_log", "only"): ("string", 0), ("tx_log", "header"): ("string", 0)}


def test_types_of_the_exports(spark, small_dir):
    types = {(r.log, r.attr): r.type for r in pipelines.infer_csv_types(spark, small_dir).collect()}
    assert types["op_log", "device1"] == "string" and types["op_log", "day"] == "bigint" and types["tx_log", "recv_ts"] == "timestamp"
