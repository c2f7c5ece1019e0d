from itertools import combinations
from urllib.parse import urlsplit

import pytest

from riskweave.llm.url_filter import RULES, judge_urls, mine_rules


def plain_rule(host, path):
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else None


def test_listed_and_mined_rules(spark):
    rows = []
    for i in range(400):
        site, folder = f"s{i % 7}", ["en", "de", "fr"][i % 3]
        rows.append((i, f"https://{site}.Example.{['net', 'com', 'org'][i % 4 % 3]}/{folder}/{i}.html?x=1#top"))
    odd = [None, "", "no scheme", "http://", "http://net", "http://net/", "http://a.net?x", "ftp://u:p@NET:80/x", "http://x://net/",
           "http://planet/", "http://example.com/de", "http://a.b.example.com/de/x", "http://é.org/fr/\n", "x" * 50_000 + "://a.net/"]
    rows += [(1000 + i, url) for i, url in enumerate(odd)] + [(1, rows[1][1])]
    found = judge_urls(spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id long, url string, verdict string, tokens string")).collect()
    assert len(found) == len(rows)
    urls = dict(rows)
    for r in found:
        url = urls[r.page_id] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
        assert (r.host, r.path) == (host, path)
        expected = plain_rule(host, path)
        assert r.rule == (expected[0] if expected else None)
        assert r.verdict == expected[1] if expected else r.verdict in ("allow", "block")
    assert urlsplit(urls[0]).hostname == next(r.host for r in found if r.page_id == 0)
    # Folder "de" is blocked wherever a rule knows it, so an unlisted site with it is blocked too.
    assert {r.verdict for r in found if r.page_id < 400 and r.host.endswith("org") and r.path.startswith("/de/")} == {"block"}


def test_nothing_to_learn_from(spark):
    kind = "page_id long, url string"
    assert judge_urls(spark.createDataFrame([], kind)).count() == 0
    assert [r.verdict for r in judge_urls(spark.createDataFrame([(1, "http://example.org/de/1")], kind)).collect()] == ["allow"]


def test_every_part_of_a_url_can_decide(spark):
    # A site's name in the middle of the host, a deep folder and a later query field, each with one verdict.
    parts = [("m.{}.example.org/fr/{}", "pills"), ("a.example.org/fr/x/{1}/{0}/y", "ads"), ("a.example.org/fr/{1}?page=1&{0}=2", "track")]
    rows = []
    for i in range(300):
        shape, bad = parts[i % 3]
        name, host = (bad, "example.com") if i % 2 else (f"good{i % 5}", "example.org")
        rows.append((i, "http://" + shape.format(name, i).replace("example.org/fr", host + ("/de" if i % 2 else "/fr"))))
    unknown = [(1000 + i, "http://" + shape.format(bad, i).replace("example.org/fr", "test/es")) for i, (shape, bad) in enumerate(parts)]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows + unknown, "page_id long, url string")).collect()}
    assert [(found[i].rule, found[i].verdict) for i, _ in unknown] == [(None, "block")] * 3
    assert [bad in found[i].mined_rule for (i, _), (_, bad) in zip(unknown, parts, strict=True)] == [True] * 3


def test_mined_rules_against_all_combinations(spark):
    have = [i * 2654435761 >> 7 & 63 for i in range(300)]
    rows = [([f"t{j}" for j in range(6) if bits >> j & 1], "block" if bits & 5 == 5 or bits & 10 == 10 or i % 9 == 0 else "allow")
            for i, bits in enumerate(have)]
    found = {(*r.tokens, r.verdict): (r.confidence, r.support) for r in mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.05, 0.8).collect()}
    sure = {}
    for size in range(1, 7):
        for tokens in combinations([f"t{j}" for j in range(6)], size):
            verdicts = [v for have, v in rows if set(tokens) <= set(have)]
            for verdict in ("allow", "block"):
                n = verdicts.count(verdict)
                if n >= 0.05 * len(rows) and n >= 0.8 * len(verdicts):
                    sure[*tokens, verdict] = n / len(verdicts), n / len(rows)
    expected = {rule: value for rule, value in sure.items()
                if not any(sure.get(tuple(t for t in rule if t != left), (0,))[0] >= value[0] for left in rule[:-1])}
    assert found.keys() == expected.keys() and len(found) > 3
    assert all(found[rule] == pytest.approx(expected[rule]) for rule in found)


def test_long_shared_paths(spark):
    path = "/".join(f"f{i}" for i in range(60))
    rows = [(i, f"http://a.example.{'com/de' if i % 2 else 'org/fr'}/{path}/{i}") for i in range(100)] + [(200, f"http://test/{path}/1")]
    assert len(judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()) == 101
