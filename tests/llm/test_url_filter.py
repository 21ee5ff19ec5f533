import re
from collections import Counter, defaultdict

from changeflow.llm.url_filter import judge_urls

RULES = [("allow", "com", "/"), ("block", "bad.com", "/en/"), ("allow", "www.bad.com", "/en/"), ("block", "net", "/fr/")]


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = host.lower()
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits)[1:] if fits else (None, None)


def test_rules_and_spreading(spark):
    urls = ["http://BAD.com/en/x?y", "https://www.bad.com/en/", "http://a.www.bad.com/en/1#t", "http://notbad.com/en/", "http://a.net/fr/1",
            "http://a.net/de/1", "http://x.com", "no host", None, "", "ftp://u@h.org:80?q=http://a.com/", "http://spam.org/1", "http://good.org/1",
            "http://blog.good.org/2", "http://lone.org/"]
    html = {"http://spam.org/1": '<a class="x" href="http://a.net/fr/">x</a>', "http://notbad.com/en/": "<a href='//good.org/1'>x</a>"}
    rows = [(i, u, html.get(u), "x") for i, u in enumerate(urls)]
    got = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string, rule string"), RULES).collect()}
    for i, url in enumerate(urls):
        host, path, (rule, verdict) = expected(url)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule), url
        assert verdict in (None, got[i]["verdict"])
    verdicts = {u: got[i]["verdict"] for i, u in enumerate(urls)}
    assert verdicts["http://spam.org/1"] == "block" and verdicts["http://a.net/de/1"] == "block"
    assert verdicts["http://good.org/1"] == verdicts["http://blog.good.org/2"] == verdicts["http://lone.org/"] == "allow"
    assert got[urls.index("http://blog.good.org/2")]["trust"] > 0 == got[urls.index("http://lone.org/")]["trust"]


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), RULES).count() == 0


def test_hosts_are_linked_to_all_domains_above_them(spark):
    from changeflow.llm.url_filter import host_links

    pages = spark.createDataFrame([("http://www.name.example.net/", None), ("http://10.0.0.1/", None)], "url string, html string")
    up = {("www.name.example.net", "name.example.net"), ("www.name.example.net", "example.net")}
    assert {tuple(r) for r in host_links(pages).collect()} == up | {(b, a) for a, b in up}


def test_shared_domains_do_not_link_their_names(spark):
    rules = [("block", "shop.co.uk", "/"), ("block", "spam.github.io", "/")]
    urls = ["http://shop.co.uk/", "http://school.co.uk/", "http://www.shop.co.uk/", "http://spam.github.io/", "http://docs.github.io/"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    assert [r["verdict"] for r in judge_urls(pages, rules).orderBy("page_id").collect()] == ["block", "allow", "block", "block", "allow"]


def test_ranks_and_number_of_seeds(spark):
    """One blocked host among many allowed ones, against ranks by plain repeated sums; a page with very many links and repeated rows are among them."""
    links = {"bad.org": ["mid.org"], "mid.org": ["bad.org", "good0.com"], **{f"good{i}.com": ["mid.org", "far.org"] for i in range(40)},
             "wide.org": [f"leaf{i}.org" for i in range(3000)] + ["bad.org"]}
    rows = [(i, f"http://{a}/", " ".join(f'<a href="https://{b}/x">y</a>' for b in to)) for i, (a, to) in enumerate(links.items())]
    got = {r["host"]: r for r in judge_urls(spark.createDataFrame(rows + rows[:3], "page_id long, url string, html string"), [("allow", "com", "/"), ("block", "bad.org", "/")]).collect()}
    edges = [(a, b) for a, to in links.items() for b in to]

    def ranks(edges, seeds):
        degree = Counter(a for a, _ in edges)
        now = dict.fromkeys(seeds, 1.0)
        for _ in range(20):
            new = defaultdict(float, dict.fromkeys(seeds, 0.15))
            for a, b in edges:
                new[b] += 0.85 * now.get(a, 0.0) / degree[a]
            now = new
        return now
    trust, distrust = ranks(edges, [a for a in links if a.endswith(".com")]), ranks([(b, a) for a, b in edges], ["bad.org"])
    for host, row in got.items():
        assert abs(row["trust"] - trust.get(host, 0)) < 1e-9 and abs(row["distrust"] - distrust.get(host, 0)) < 1e-9, host
    assert got["mid.org"]["verdict"] == "allow" and got["wide.org"]["verdict"] == "block"
