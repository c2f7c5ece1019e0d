import random

import pytest
import xxhash

from riskweave.llm import near_copies
from riskweave.operators.components import components
from tests.llm.rows import ODD_TEXTS, documents


def plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, distance=3):
    """Smallest index reachable over links, by comparing all pairs."""
    label = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= distance:
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_every_close_pair_agrees_under_a_mask():
    rng = random.Random(1)
    for distance in (1, 3, 5):
        masks = near_copies.covering_masks(distance)
        for _ in range(300):
            flips = sum(1 << b for b in rng.sample(range(64), distance))
            assert any(not flips & mask for mask in masks)


@pytest.mark.parametrize("compared", [4096, 3])
def test_links_reach_all_that_comparison_reaches(spark, compared):
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(12)]
    for _ in range(70):
        values.append(rng.choice(values) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    values = sorted(set(values))
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    prints = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    links = near_copies.links(prints, 3, compared)
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 3 for r in links.collect())
    found = {r.node: r.component for r in components(links).collect()}
    expected = groups(values)
    same = {}
    for v, label in zip(values, expected, strict=True):
        assert same.setdefault(label, found.get(signed(v), signed(v))) == found.get(signed(v), signed(v))
    assert len(set(same.values())) == len(same)


def test_documents(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = ODD_TEXTS + [(50, text), (51, text.upper()), (52, text + " end"), (53, text.replace("w7 ", "v7 "))]
    found = near_copies.find_near_copies(documents(spark, rows)).collect()
    prints = [plain_fingerprint(t or "") for _, t in rows]
    ids = [i for i, _ in rows]
    label = groups(prints)
    smallest = {}
    for i, l in zip(ids, label, strict=True):
        if i is not None:
            smallest[l] = min(smallest.get(l, i), i)
    expected = sorted((i or 0, f"{p:016x}", smallest.get(l) or 0) for i, p, l in zip(ids, prints, label, strict=True))
    assert sorted((r.doc_id or 0, r.fingerprint, r.component_id or 0) for r in found) == expected
    assert sum(r.kept for r in found) == len(set(label))
    assert near_copies.find_near_copies(documents(spark, [])).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b")
    found = components(links).collect()
    assert len(found) == 301 and len({r.component for r in found}) == 1
