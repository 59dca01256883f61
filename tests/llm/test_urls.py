"""The URL classifier on hosts that are not in its training table."""

import random

from sensorflow.llm import urls
from sensorflow.llm.urllabels import ENDINGS, ORDINARY, PATHS, PREFIXES, UNWANTED, host_names, labelled_urls, made_up_word


def test_unseen_hosts_are_judged_by_their_names(spark):
    pick = random.Random(77)
    train = labelled_urls()
    seen = {url.split("/")[2] for url, _ in train}
    known = {name for host in seen for name in host.split(".")}
    kinds = {"ordinary": (0, host_names(ORDINARY, 6, pick)), "unknown": (0, [made_up_word(pick) for _ in range(500)]),
             "unwanted": (1, host_names(UNWANTED, 6, pick))}
    rows = [(kind, label, f"https://{pick.choice(PREFIXES)}{name}.{pick.choice(ENDINGS)}{pick.choice(PATHS)}")
            for kind, (label, names) in kinds.items() for name in names if name not in known]
    pages = spark.createDataFrame([(at, url) for at, (_, _, url) in enumerate(rows)], "page_id long, url string")
    found = urls.judge(pages, spark.createDataFrame(train, "url string, label int"), [urls.Rule("no-such-host/", "allow")])
    right = {kind: [] for kind in kinds}
    for row in found.collect():
        kind, label, _ = rows[row.page_id]
        right[kind].append((row.verdict == "block") == (label == 1))
    shares = {kind: sum(one) / len(one) for kind, one in right.items()}
    assert all(len(one) > 100 for one in right.values())
    assert min(shares.values()) >= 0.9, shares


def test_odd_urls(spark):
    """Repeated rows, very long and broken URLs, extra columns, empty tables."""
    odd = [(1, None), (1, None), (2, ""), (3, "no host"), (4, "https://museum.example/" + "a" * 200_000), (None, "http://casino.example"),
           (5, "HTTP://WWW.Example.ORG?x"), (6, "://")]
    labelled = spark.createDataFrame(labelled_urls(2), "url string, label int")
    pages = spark.createDataFrame([(*row, "clash") for row in odd], "page_id long, url string, host string")
    found = urls.judge(pages, labelled, [urls.Rule("org/", "allow")]).collect()
    assert len(found) == len(odd) and all(row.verdict in ("allow", "block") for row in found)
    assert [(row.host, row.path, row.rule) for row in found if row.page_id == 5] == [("www.example.org", "", None)]
    assert urls.judge(pages.limit(0), labelled, []).count() == 0
