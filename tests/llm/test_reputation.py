"""URL parsing, rules and reputation against rows worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from tunestar.llm import reputation

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"))


def judged(spark, urls, outcomes=(), **options):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    seen = spark.createDataFrame(list(outcomes), "host string, good boolean")
    out = reputation.judge_urls(pages, reputation.host_reputation(seen), RULES, **options)
    assert out.columns == ["page_id", "url", "host", "rule", "verdict_on_url"]
    return [tuple(r["verdict_on_url"])[:4] for r in out.orderBy("page_id").collect()]


def test_parsing_and_rules(spark):
    rows = judged(spark, [
        None, "", "no scheme/en/", "HTTP://M.Example.COM/en/5?x=/#y", "http://www.example.com/en/", "http://www.example.com/EN/",
        "http://a.net/es/1", "http://net/es/", "http://xnet/es/", "http://a.org?q=://b.com/", "a\nb://h.com#/en/", "http://Ä.com",
    ])
    assert rows == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("m.example.com", "/en/5", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("www.example.com", "/EN/", "com/", "allow"), ("a.net", "/es/1", "net/es/", "block"), ("net", "/es/", "net/es/", "block"),
        ("xnet", "/es/", None, "allow"), ("a.org", "", None, "allow"), ("h.com", "", None, "allow"), ("Ä.com", "", None, "allow"),
    ]


def test_bad_hosts_are_blocked_and_thin_evidence_leans_on_the_domain(spark):
    seen = [("bad.spam.org", False)] * 60 + [("good.fine.org", True)] * 80 + [("new.fine.org", False)] + [("other.fine.org", True)] * 30
    seen += [(None, True), ("x.org", None)]
    rows = judged(spark, ["http://bad.spam.org/", "http://unseen.spam.org/", "http://good.fine.org/", "http://new.fine.org/", "http://a.io/"], seen)
    assert [r[3] for r in rows] == ["block", "block", "allow", "allow", "allow"]


def by_hand(seen):
    """Posteriors (level, name): (alpha, beta), worked out group by group."""
    parts = {"host": lambda h: h, "domain": lambda h: ".".join(h.split(".")[-2:]), "suffix": lambda h: h.split(".")[-1]}

    def counts(level, name, without=lambda h: False):
        good = [g for h, g in seen if not without(h) and (level == "all" or parts[level](h) == name)]
        return len(good), sum(good)

    doubt, out = {}, {}
    for level in ("suffix", "domain", "host"):
        priors = {}
        for name in {parts[level](h) for h, _ in seen}:
            own = lambda h: parts[level](h) == name
            member = next(h for h, _ in seen if own(h))
            n, k = counts("all", "", own)
            share, weight = (k + 1) / (n + 2), n + 2
            for above in ("suffix", "domain", "host"):
                if above == level:
                    break
                n, k = counts(above, parts[above](member), own)
                weight = 1 / (doubt[above] + 1 / weight)
                share, weight = (weight * share + k) / (weight + n), weight + n
            priors[name] = share, weight
        between = scale = known = 0
        for name, (share, weight) in priors.items():
            (n, k), v = counts(level, name), share * (1 - share)
            between, scale = between + (k - n * share) ** 2 - n * v, scale + n * (n - 1) * v
            known += n * (n - 1) * v / weight
        part = min(max(between / scale if scale else 0, 0), 1 / 3)
        doubt[level] = max(part / (1 - part) - (known / scale if scale else 0), 0)
        for name, (share, weight) in priors.items():
            n, k = counts(level, name)
            weight = 1 / (doubt[level] + 1 / weight)
            out[level, name] = weight * share + k, weight * (1 - share) + n - k
    return out


def test_posteriors_match_those_worked_out_group_by_group(spark):
    seen = [(f"h{i % 7}.d{i % 3}.{'org' if i % 3 else 'com'}", i % 7 > 2 or i % 5 == 0) for i in range(200)] + [("alone.net", False)] * 4
    got = reputation.host_reputation(spark.createDataFrame(seen, "host string, good boolean")).where("level != 'all'").collect()
    wanted = by_hand(seen)
    assert {(r["level"], r["name"]) for r in got} == wanted.keys()
    for r in got:
        alpha, beta = wanted[r["level"], r["name"]]
        assert abs(r["alpha"] - alpha) < 1e-6 and abs(r["beta"] - beta) < 1e-6, r


def test_a_hosts_outcomes_count_once(spark):
    """The only host of its domain has the domain's posterior, not one that its outcomes enter twice."""
    seen = [(f"h{i}.org", i % 10 > 0) for i in range(1000)] + [("only.spam.org", False)] * 4
    rows = reputation.host_reputation(spark.createDataFrame(seen, "host string, good boolean"))
    found = {r["level"]: r["alpha"] / (r["alpha"] + r["beta"]) for r in rows.where("name IN ('only.spam.org', 'spam.org')").collect()}
    assert abs(found["host"] - found["domain"]) < 0.1


def test_domain_under_a_two_label_suffix(spark):
    row = reputation.with_domain(spark.createDataFrame([("a.b.co.uk",), ("b.org",), ("localhost",), ("",)], "host string"))
    assert [(r["domain"], r["suffix"]) for r in row.collect()] == [("b.co.uk", "co.uk"), ("b.org", "org"), ("localhost", "localhost"), ("", "")]


def test_empty_tables(spark):
    assert judged(spark, []) == []
