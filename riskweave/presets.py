"""Column lists and constants of the account-risk feature set.

Every operator takes its columns as arguments; these presets are the
values the scoring jobs use for the operation log (``op``) and the
payment log (``tx``).
"""

from __future__ import annotations

UID = "uid"
SPLIT = "split"
TRAIN = "train"
TEST = "test"
OTHER_BUCKET = "THE_OTHER"

# Text columns of each log, in table order (the key, split and arrival time excluded).
OP_COLUMNS = [
    "day", "time", "mode", "success", "os", "version", "device1", "device2",
    "device_code1", "device_code2", "device_code3", "mac1", "mac2", "wifi",
    "ip1", "ip2", "ip1_sub", "ip2_sub", "geo_code",
]
TX_COLUMNS = [
    "day", "time", "channel", "trans_type1", "trans_type2", "market_type",
    "amt_src1", "amt_src2", "trans_amt", "bal", "merchant", "acc_id1",
    "acc_id2", "acc_id3", "code1", "code2", "market_code", "device1",
    "device2", "device_code1", "device_code2", "device_code3", "mac1", "ip1",
    "ip1_sub", "geo_code",
]

# Link-graph column sets: base identifiers, device codes and accounts.
OP_BASE = ["device1", "device2", "mac1", "mac2", "ip1", "wifi", "geo_code", "ip1_sub"]
TX_BASE = ["device1", "device2", "mac1", "ip1", "geo_code", "ip1_sub"]
CODES = ["device_code1", "device_code2", "device_code3"]
TX_ACCOUNTS = ["merchant", "acc_id1", "acc_id2", "acc_id3"]

OP_IDENTIFIERS = OP_BASE + CODES
TX_IDENTIFIERS = TX_BASE + CODES + TX_ACCOUNTS

# Columns whose values are evidence when a risky account has them too, each in whichever log has it.
EVIDENCE_COLUMNS = [
    "device1", "device2", "device_code1", "device_code2", "device_code3", "mac1", "mac2", "ip1", "ip1_sub",
    "wifi", "geo_code", "merchant", "acc_id1", "acc_id2", "acc_id3",
]

# Columns whose per-split popularity is attached to each event.
OP_POPULARITY = [
    "version", "device1", "device2", "device_code1", "device_code2",
    "device_code3", "mac1", "ip1", "wifi", "ip1_sub",
]
OP_POPULARITY_ROW = OP_POPULARITY + ["ip2", "ip2_sub"]
TX_POPULARITY = [
    "acc_id1", "acc_id2", "acc_id3", "device_code1", "device_code2",
    "device_code3", "device1", "device2", "mac1", "ip1", "ip1_sub",
]

# Raw columns whose distinct count per user is a graph feature.
OP_DISTINCT = [
    "day", "time", "mode", "success", "os", "version", "device1", "device2", "mac1",
    "mac2", "ip1", "wifi", "geo_code", "ip1_sub", "device_code1", "device_code2", "device_code3",
]
TX_DISTINCT = list(TX_COLUMNS)

# Low-cardinality category columns pivoted per user.
OP_CATEGORIES = ["success", "os", "hour", "day_part", "mac1_flag", "mac2_flag", "device_code3_flag"]
TX_CATEGORIES = [
    "channel", "hour", "day_part", "amt_src1", "trans_type1", "trans_type2",
    "market_type", "mac1_flag", "bal_flag",
]

# Top-K profiles: column -> K.
OP_TOPK = {"mode": 30, "device1": 20, "device2": 35, "brand": 25}
TX_TOPK = {"trans_amt": 25, "merchant": 10, "device1": 20, "device2": 35, "brand": 25, "amt_src2": 25}
OP_SHARED_TOPK = {"version": 15, "wifi": 10, "ip1_sub": 20}
TX_SHARED_TOPK = {"merchant": 25, "bal": 10, "ip1_sub": 15}

# Placeholder balance written by the payment system when none is known.
PLACEHOLDER_BALANCE = 100

# Targets and weights of the detection score (false-positive rate -> weight).
TPR_TARGETS = [(0.001, 0.4), (0.005, 0.3), (0.01, 0.3)]

# Blend exponents of the behaviour and the graph score; they are not normalised.
BLEND_EXPONENTS = (0.4, 0.5)


def link_pairs(base: list[str], codes: list[str], accounts: list[str] | None = None) -> list[tuple[str, str]]:
    """Ordered (centre, neighbour) column pairs of the link graph.

    Pairs of base identifiers, base with device code in both directions and,
    for the payment log, accounts among themselves. A pair whose centre name
    is contained in the neighbour name is skipped, which drops self pairs and
    (ip1, ip1_sub) while keeping (ip1_sub, ip1).
    """
    pairs: list[tuple[str, str]] = []
    for a in base:
        for b in base:
            if a not in b:
                pairs.append((a, b))
    for a in codes:
        for b in base:
            pairs.append((a, b))
    for a in base:
        for b in codes:
            pairs.append((a, b))
    for a in accounts or []:
        for b in accounts or []:
            if a not in b:
                pairs.append((a, b))
    return pairs


OP_PAIRS = link_pairs(OP_BASE, CODES)
TX_PAIRS = link_pairs(TX_BASE, CODES)
TX_ACCOUNT_PAIRS = link_pairs([], [], TX_ACCOUNTS)
TX_ALL_PAIRS = TX_PAIRS + TX_ACCOUNT_PAIRS

# Behaviour model: one weighted boosted-tree classifier.
BEHAVIOUR_GBT = {
    "rounds": 400, "step": 0.05, "depth": 4, "min_leaf": 20, "feature_fraction": 0.8,
    "row_fraction": 1.0, "seed": 2018,
}
# Weight of a tag-1 user in the behaviour model (tag-0 users weigh 1).
POSITIVE_WEIGHT = 0.3
# Weights among which tuning chooses, and the rounds of each of its fits.
WEIGHT_CANDIDATES = (0.1, 0.3, 1.0)
TUNING_ROUNDS = 60
# Rounds at which the behaviour model's training curve is reported.
CURVE_EVERY = 20

# Graph model: cross-validated boosted trees with early stopping.
GRAPH_GBT = {
    "step": 0.05, "depth": 7, "min_leaf": 5, "feature_fraction": 0.77, "row_fraction": 0.9, "seed": 1000,
}
GRAPH_MAX_ROUNDS = 5000
GRAPH_PATIENCE = 30
# Rounds after which a fold's held-out loss is first looked at; no fit can stop earlier with this patience.
GRAPH_FIRST_ROUNDS = 31
FOLDS = 5
FOLD_SEED = 2018
