"""Declared schemas of the logs and user tables.

Reading with a declared schema keeps training and scoring on one set of
types and keeps identifier text (leading zeros included) as text.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


OP_LOG_SCHEMA = _struct([
    ("uid", _L), ("split", _S), ("day", _I), ("time", _S), ("mode", _S),
    ("success", _I), ("os", _I), ("version", _S), ("device1", _S), ("device2", _S),
    ("device_code1", _S), ("device_code2", _S), ("device_code3", _S), ("mac1", _S),
    ("mac2", _S), ("wifi", _S), ("ip1", _S), ("ip2", _S), ("ip1_sub", _S),
    ("ip2_sub", _S), ("geo_code", _S), ("recv_ts", _TS),
])

TX_LOG_SCHEMA = _struct([
    ("uid", _L), ("split", _S), ("day", _I), ("time", _S), ("channel", _I),
    ("trans_type1", _S), ("trans_type2", _I), ("market_type", _I), ("amt_src1", _S),
    ("amt_src2", _S), ("trans_amt", _L), ("bal", _L), ("merchant", _S), ("acc_id1", _S),
    ("acc_id2", _S), ("acc_id3", _S), ("code1", _S), ("code2", _S), ("market_code", _S),
    ("device1", _S), ("device2", _S), ("device_code1", _S), ("device_code2", _S),
    ("device_code3", _S), ("mac1", _S), ("ip1", _S), ("ip1_sub", _S), ("geo_code", _S),
    ("recv_ts", _TS),
])

SPINE_SCHEMA = _struct([("uid", _L), ("tag", _I)])

MODEL_SCORES_SCHEMA = _struct([("uid", _L), ("model", _S), ("score", T.DoubleType())])

SCORE_FILE_SCHEMA = _struct([("uid", _L), ("tag", T.DoubleType())])

SCHEMAS = {
    "op_log": OP_LOG_SCHEMA,
    "tx_log": TX_LOG_SCHEMA,
    "user_tags": SPINE_SCHEMA,
    "score_requests": SPINE_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
}
