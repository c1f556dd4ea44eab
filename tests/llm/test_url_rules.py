import random
from collections import defaultdict
from itertools import combinations
from math import log

from pyspark.sql import functions as F

from ticklake.llm.url_rules import ALLOW, BLOCK, CHANCE, judge_urls, learnt_rules

RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/de/": BLOCK}


def plain_parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest] + [len(rest)])
    host, rest = rest[:cut], rest[cut:]
    return host.lower(), rest[: min([rest.find(c) for c in "?#" if c in rest] + [len(rest)])]


def test_written_rules_and_parts(spark):
    none = spark.createDataFrame([], "url string, unwanted boolean")
    cases = {
        "http://WWW.Example.ORG/es/4?x=/en/1": "example.org/es/", "https://example.org/en/17#a": "example.org/en/1",
        "https://example.org/en/2": "org/", "https://badexample.org/es/": "org/", "https://a.com/de/": "com/de/", "https://a.com/de": None,
        "https://org/": "org/", "https://x.org": None, "https://x.org?q=/": None, "noscheme.org/es/": None, "": None, None: None,
        "a\nb://x.net/p\n?q://z.org/": None, "https://x.net/" + "a/" * 20_000: None,
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r["id"]: r for r in judge_urls(pages, none, RULES).collect()}
    assert len(got) == len(cases)
    for i, (url, rule) in enumerate(cases.items()):
        assert got[i][1:5] == (*plain_parts(url), rule, RULES.get(rule, ALLOW)), url


def labelled(spark):
    rows = [(f"https://{h}.net/{p}/{i}", h == "spam" and p == "buy") for h in ("spam", "good") for p in ("buy", "read") for i in range(50)]
    return spark.createDataFrame(rows + [(None, True), ("https://spam.net/buy/x", None)], "url string, unwanted boolean")


def test_combinations_are_learnt_and_matched(spark):
    found = {frozenset(r["tokens"]): r["confidence"] for r in learnt_rules(labelled(spark), 0.05, 0.9).collect()}
    assert frozenset({"host spam", "path buy"}) in found
    assert not {frozenset({"host spam"}), frozenset({"path buy"}), frozenset({"host net"})} & set(found)
    pages = [(1, "https://spam.net/buy/900"), (1, "https://spam.net/buy/900"), (2, "https://spam.net/read/1"), (3, "https://good.net/buy/1"), (None, None)]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string"), labelled(spark), {}, support=0.05, confidence=0.9)
    assert sorted((r["id"] or 0, r["verdict"]) for r in got.collect()) == [(0, ALLOW), (1, BLOCK), (1, BLOCK), (2, ALLOW), (3, ALLOW)]
    assert judge_urls(spark.createDataFrame(pages, "page_id long, url string").where(F.lit(False)), labelled(spark), RULES).count() == 0


def test_a_small_host_is_learnt_in_a_large_table(spark):
    good = spark.range(3000).selectExpr("concat('https://h', id % 300, '.net/p/', id) url", "false unwanted")
    few = [(f"https://{host}.net/p/x{i}", True) for host, n in (("spam", 5), ("rare", 4)) for i in range(n)]
    labelled = good.union(spark.createDataFrame(few, "url string, unwanted boolean"))
    assert [r["tokens"] for r in learnt_rules(labelled).collect() if len(r["tokens"]) == 1] == [["host spam"]]
    pages = spark.createDataFrame([(1, "https://spam.net/p/9"), (2, "https://rare.net/p/9"), (3, "https://h7.net/p/9")], "page_id long, url string")
    assert {r["id"]: r["verdict"] for r in judge_urls(pages, labelled, {}).collect()} == {1: BLOCK, 2: ALLOW, 3: ALLOW}
    assert learnt_rules(spark.createDataFrame(few[-4:], "url string, unwanted boolean")).count() == 0


def plain_rules(rows, confidence=0.7, least=5):
    """Every set of pages that some tokens share, if it is unwanted more often than chance explains."""
    pages = defaultdict(set)
    for i, (url, _) in enumerate(rows):
        host, *path = url.split("://")[1].split("/")
        for token in {f"host {x}" for x in host.split(".")} | {f"path {x}" for x in path if x}:
            pages[token].add(i)
    names = {}
    for token in sorted(pages):
        if len(pages[token]) >= least:
            names.setdefault(frozenset(pages[token]), token)
    bad = {i for i, (_, unwanted) in enumerate(rows) if unwanted}
    sets = {}
    for n in range(1, len(names) + 1):
        more = {frozenset(names[p] for p in c): frozenset.intersection(*c) for c in combinations(names, n)}
        more = {k: p for k, p in more.items() if len(p) >= least}
        if not more:
            break
        sets |= more
    looked_at = len(sets) + sum(len(p & bad) >= least for p in sets.values()) + (len(bad) >= least)
    usual, out = len(bad) / len(rows), set()
    for tokens, p in sets.items():
        k, n = len(p & bad), len(p)
        if k >= least and k / n >= confidence and k / n > usual:
            ratio = k * log(k / n / usual) + ((n - k) * log((1 - k / n) / (1 - usual)) if k < n else 0)
            if ratio >= log(looked_at / CHANCE):
                out.add(tokens)
    return out


def test_rules_equal_brute_force(spark):
    rng = random.Random(6)
    rows = []
    for i in range(400):
        host, section, tag = rng.choice("abcd"), rng.choice("xyz"), rng.choice("pqr")
        rows.append((f"https://{host}.net/{section}/{section}{section}/{tag}/{i}", rng.random() < (0.9 if host == "a" and tag == "p" else 0.85 if section == "z" else 0.1)))
    got = [frozenset(r["tokens"]) for r in learnt_rules(spark.createDataFrame(rows, "url string, unwanted boolean")).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_rules(rows) and len(got) > 3


def test_a_deep_folder_is_one_token(spark):
    deep = "/".join(f"part{i}" for i in range(30))
    rows = [(f"https://h.net/{deep}/{i}", True) for i in range(40)] + [(f"https://h.net/{i}", False) for i in range(200)]
    labelled = spark.createDataFrame(rows, "url string, unwanted boolean")
    assert learnt_rules(labelled).count() == 2  # the folder, alone and with what all pages share
    pages = spark.createDataFrame([(1, f"https://h.net/{deep}/x"), (2, "https://h.net/x")], "page_id long, url string")
    assert {r["id"]: r["verdict"] for r in judge_urls(pages, labelled, {}).collect()} == {1: BLOCK, 2: ALLOW}


def test_held_out_pages_are_blocked_for_a_reason_only(spark):
    rng = random.Random(3)
    urls = [(i, f"https://h{rng.randrange(40)}.net/{rng.choice('abcdefgh')}/{i}") for i in range(3000)]
    for depends in (True, False):
        unwanted = {i: rng.random() < (0.95 if depends and "/a/" in u else 0.2) for i, u in urls}
        labelled = spark.createDataFrame([(u, unwanted[i]) for i, u in urls if i % 3], "url string, unwanted boolean")
        pages = spark.createDataFrame([r for r in urls if r[0] % 3 == 0], "page_id long, url string")
        blocked = [r["id"] for r in judge_urls(pages, labelled, {}).collect() if r["verdict"] == BLOCK]
        if depends:
            assert len(blocked) > 80 and sum(unwanted[i] for i in blocked) > 0.85 * len(blocked)
        else:
            assert len(blocked) < 10
