from clintab.llm.urls import judge, label_by_host

# Invented addresses.
URLS = [
    ("http://A.Net/x?q=http://b.org/fr/", "a.net", "/x", "net/", "block"), ("https://example.net/en/1#t", "example.net", "/en/1", "example.net/en/", "allow"),
    ("http://w.example.com/de/5", "w.example.com", "/de/5", "example.com/de/", "block"), ("http://a.org/fr/?x", "a.org", "/fr/", "org/fr/", "allow"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"), ("http://a.net", "a.net", "", None, None),
    ("no scheme/x", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None), ("x://É.ORG?a/b", "É.org", "", None, None),
    ("http://a\nb.org/fr/\nz", "a\nb.org", "/fr/\nz", "org/fr/", "allow"), ("x" * 100_000 + "://q.org/fr/", "q.org", "/fr/", "org/fr/", "allow"),
]


def test_rules_hosts_and_paths(spark):
    rows = [(i, u[0], "x") for i, u in enumerate(URLS)] + [(None, "http://a.net/", "x")] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, features string")
    for labelled in (label_by_host(pages), label_by_host(pages).where("false")):
        got = {r.page_id: r for r in judge(pages, labelled).collect()}
        assert len(got) == len(URLS) + 1
        for i, (_, host, path, rule, verdict) in enumerate(URLS):
            assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
            assert got[i].verdict == verdict or (rule is None and got[i].verdict in ("allow", "block"))


def test_trees_tell_unseen_hosts_apart(spark):
    kinds = ["casino-win", "cheap-pills", "free-bets", "news", "garden", "recipes"]
    learn = [(f"http://{kinds[i % 6]}.site{i % 7}.com/a/{i}", int(i % 6 < 3)) for i in range(600)]
    asked = [(1, "http://big-wins-now.site3.com/a/5", 1), (2, "http://kitchen.site3.com/a/5", 0)]
    pages = spark.createDataFrame(asked, "page_id long, url string, label int")
    got = {r.page_id: r.verdict for r in judge(pages, spark.createDataFrame(learn, "url string, label int")).collect()}
    assert got == {1: "block", 2: "allow"}


def test_suffixes_outside_the_sample_keep_their_share(spark):
    # Invented addresses that differ in nothing but their domain; a few of the domains are in the sample.
    name = lambda i: f"http://www.site{1000 + i * 7919 % 9000}.com/a/"
    learn = [(f"{name(i)}{k}", i % 2) for i in range(300) for k in range(10, 40)]
    pages = spark.createDataFrame([(i, f"{name(i)}50") for i in range(300)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge(pages, spark.createDataFrame(learn, "url string, label int"), rows=300).collect()}
    assert got == {i: "block" if i % 2 else "allow" for i in range(300)}


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge(pages, label_by_host(pages)).count() == 0
