import random
import re

from awardlens.llm.url_filter import Rule, judge_urls

RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "shop.com", "/en/"),
    Rule("allow", "www.shop.com", "/en/"),
    Rule("block", "net", "/ads"),
]


def plain(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1], found[2]) if found else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules_and_learned_verdicts(spark):
    rng = random.Random(9)  # all addresses are made up
    urls = [None, "", "no scheme", "http://COM", "https://Shop.COM/en/a?b=/", "http://www.shop.com/en/?q", "x://a.shop.com/EN/", "a://b://c.com/", "http://xcom/", "http://É.com/\n#x"]
    urls += [f"http://s{rng.randrange(99)}.net/ads{rng.getrandbits(60)}?x={rng.getrandbits(40)}&y=1" for _ in range(300)]
    urls += [f"http://{rng.choice('abcdef')}.com/news/about" for _ in range(300)]
    spam = [f"http://t{rng.randrange(99)}.org/ads{rng.getrandbits(60)}?x={rng.getrandbits(40)}&y=1" for _ in range(100)]
    good = [f"http://{rng.choice('abcdef')}.org/news/about" for _ in range(100)]
    df = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls + spam + good)], "page_id long, url string, rule string")
    got = {r.page_id: r for r in judge_urls(df, RULES).collect()}
    for i, url in enumerate(urls):
        host, path, rule, verdict = plain(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    n = len(urls)
    right = sum(got[n + i].verdict == "block" for i in range(100)) + sum(got[n + 100 + i].verdict == "allow" for i in range(100))
    assert right >= 180  # endings that no rule covers


def test_odd_rows(spark):
    schema = "page_id long, url string"
    assert judge_urls(spark.createDataFrame([], schema), RULES).count() == 0
    rows = spark.createDataFrame([(1, "http://a.com/"), (1, "http://a.com/"), (None, "ftp://b.org")], schema)
    assert [r.verdict for r in judge_urls(rows, RULES).collect()] == ["allow"] * 3
    assert [r.verdict for r in judge_urls(rows, []).collect()] == ["allow"] * 3
