"""URL rules against a version that tries every rule on every address.  All addresses are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from tessera.llm import url_rules

SITES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
PATTERNS = [(0, "block", p) for p in ["*ads*", "||shop.*^cart", "|www.", "/end|", "a.b?c+(d)", "-x-*-y-", "^q^", "b"]]
PATTERNS += [(0, "allow", "/end|"), (2, "allow", "never.seen"), (-1, "block", "*"), (0, "block", ""), (0, "block", None), (0, "block", "||")]


def parts(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    tail = rest[len(host):]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    return host, re.match("[^?#]*", tail)[0], host + tail


def fits(pattern, address):
    """Whether a pattern fits, tried at every place by hand."""
    tied = pattern.startswith("|")
    starts = [0] if tied else range(len(address) + 1)
    if pattern.startswith("||"):
        host = re.match("[^/?#]*", address)[0]
        starts = [0] + [i + 1 for i, c in enumerate(host) if c == "."]
    body, ended = re.sub(r"^\|\|?|\|$", "", pattern), pattern.endswith("|")

    def go(p, i):
        if p == len(body):
            return not ended or i == len(address)
        if body[p] == "*":
            return any(go(p + 1, k) for k in range(i, len(address) + 1))
        if body[p] == "^":
            if i == len(address):
                return go(p + 1, i)
            return not re.match(r"[A-Za-z0-9_.%-]", address[i]) and go(p + 1, i + 1)
        return i < len(address) and address[i] == body[p] and go(p + 1, i + 1)

    return any(go(0, i) for i in starts)


def some_urls():
    rng = random.Random(4)
    hosts = ["a.net", "net", "xnet", "Example.NET", "w.example.net", "example.com", "m.EXAMPLE.com", "b.org", "org",
             "shop.de", "www.shop.de", "www.x", "a.net:80", "u@example.net", "ads.é.org", "-x-1-y-.org"]
    tails = ["", "/", "/en/", "/en", "/de/1", "/DE/1", "/fr/?q=1", "?x=/en/", "#/fr/", "/cart", "/cart/1", "/end",
             "/end/", "/a.b?c+(d)", "/loads/1", "/q", "/b", "/bb\n/b", "/é/en/"]
    urls = [f"{rng.choice(['http', 'HTTPS', ''])}://{rng.choice(hosts)}{rng.choice(tails)}" for _ in range(300)]
    return urls + [None, "", "no address", "://", "a://b://net/", "http://x.org/" + "en/" * 20_000, urls[0], urls[0]]


@pytest.mark.parametrize("broadcast_chars", [1 << 20, 0])
def test_rules_equal_a_full_search(spark, broadcast_chars):
    rows = [(i if i != 7 else None, u, "h", 5) for i, u in enumerate(some_urls())]
    rules = [(1, v, "||" + p) for v, p in SITES] + PATTERNS
    pages = spark.createDataFrame(rows, "page_id bigint, url string, host string, word int")
    listed = spark.createDataFrame(rules + rules[:2], url_rules.RULE_SCHEMA)
    want = []
    for page_id, url, *_ in rows:
        host, path, address = parts(url)
        if len(address) > 10_000:  # too long for the search by hand; only the star fits it
            hits = [(-1, 1, "block", "*")]
        else:
            hits = [(p, len(t), v, t) for p, v, t in rules if t and t != "||" and fits(t, address)]
        best = max(hits, default=(None, None, "allow", None))
        want.append((page_id, url, host, path, best[0], best[3], best[2]))
        sites = [(len(r), v, r) for v, r in SITES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
                 and path.startswith("/" + r.split("/", 1)[1])]
        if sites:
            assert best[3] == "||" + max(sites)[2]
    got = url_rules.judge_urls(pages, listed, broadcast_chars=broadcast_chars).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_rules_are_filed_under_their_rarest_word(spark):
    rules = url_rules._compiled(spark.createDataFrame(
        [(0, "block", p) for p in ["||ads.example.com^", "/common/rare|", "*open*", "/half*", "/a/*/b^"]],
        url_rules.RULE_SCHEMA))
    words = spark.createDataFrame([(w,) for w in ["com", "com", "example", "ads", "ads", "common", "common", "a"]],
                                  "word string")
    filed = {r["pattern"]: r["word"] for r in url_rules._filed(rules, words, True).collect()}
    assert filed == {"||ads.example.com^": "example", "/common/rare|": "rare", "*open*": "", "/half*": "",
                     "/a/*/b^": "b"}


def test_no_pages_and_no_rules(spark):
    none = spark.createDataFrame([], "page_id bigint, url string")
    rules = url_rules.rule_table(spark, url_rules.SITE_RULES)
    assert url_rules.judge_urls(none, rules).count() == 0
    one = spark.createDataFrame([(1, "http://a.net/")], "page_id bigint, url string")
    assert url_rules.judge_urls(one, rules.limit(0)).first()["verdict"] == "allow"


def test_page_table_has_site_rules(spark, sf0001):
    rows = url_rules.filter_pages(spark, sf0001).collect()
    assert rows and {r["rule"] for r in rows} <= {p[2][2:] for p in url_rules.SITE_RULES} | {None}
    for r in rows:
        assert (r["rule"] is None) == (r["pattern"] is None or not r["pattern"].startswith("||" + (r["rule"] or "\0")))
