"""Tests for URL filtering and host reputation. All URLs and pages are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rackledger.llm import link_graph, url_filter
from rackledger.llm.link_graph import compute_host_reputation
from rackledger.llm.queries import URL_RULES, url_report
from rackledger.llm.staging import staged
from rackledger.llm.url_filter import (
    drop_blocked_pages,
    extract_host_links,
    classify_pages,
    create_rules_df,
)
from tests.builders import frame
from tests.llm.support import (
    CLASHING_COLUMNS,
    count_rows,
    make_random_text,
    read_sample_rows,
)


def pages(spark, rows):
    df = frame(
        spark,
        "page_id long, url string, html string",
        [(*row, None)[:3] for row in rows],
    )
    return df.withColumns(
        {
            name: F.lit(name)
            for name in (*CLASHING_COLUMNS, "host", "path", "rule", "verdict")
        }
    )


def build_links_html(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/page">link</a>' for host in hosts)


def reference_rule_match(
    url: str | None, rules: dict[str, str]
) -> tuple[str, str, str | None]:
    host_and_path = re.split("[?#]", url.partition("://")[2])[0] if url else ""
    raw_host, slash, path = host_and_path.partition("/")
    host, path = raw_host.encode().lower().decode(), slash + path

    def matches_url(rule: str) -> bool:
        domain = rule.partition("/")[0]
        return f".{host}".endswith(f".{domain}") and path.startswith(
            rule.removeprefix(domain)
        )

    return (
        host,
        path,
        max(
            filter(matches_url, rules),
            key=lambda rule: (len(rule), rules[rule] == "block"),
            default=None,
        ),
    )


def reference_pagerank(
    links: set[tuple[int, int]], seeds: np.ndarray, damping: float
) -> np.ndarray:
    adjacency = np.zeros((len(seeds), len(seeds)))
    for source, target in links:
        adjacency[target, source] = source != target
    return np.linalg.solve(
        np.eye(len(seeds)) - damping * adjacency / np.maximum(adjacency.sum(axis=0), 1),
        seeds,
    )


def test_scores_match_reference_pagerank_on_graph_with_hub(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(link_graph, "FAN_SIZE", 3)
    rng = random.Random(3)
    links = [(rng.randrange(30), rng.randrange(40)) for _ in range(70)]
    links += [
        link for neighbor in range(1, 25) for link in ((0, neighbor), (neighbor, 0))
    ]
    trust, distrust = np.zeros((2, 40))
    trust[[0, 5]], distrust[[5, 33]] = (1, 0.5), (0.25, 1)
    links_df = frame(
        spark,
        "source string, target string",
        [*((str(a), str(b)) for a, b in links), ("1", None)],
    )
    seeds = [
        ("0", 1.0, None),
        ("5", 0.25, 0.25),
        ("5", 0.25, 0.0),
        ("33", 0.0, 1.0),
        (None, 1.0, 1.0),
    ]
    actual = np.zeros((40, 2))
    for row in compute_host_reputation(
        links_df, frame(spark, "host string, trust double, distrust double", seeds), 0.3
    ).collect():
        actual[int(row.host)] = row.trust, row.distrust
    assert actual[:, 0] == pytest.approx(
        reference_pagerank(set(links), trust, 0.3), abs=2e-4
    )
    assert actual[:, 1] == pytest.approx(
        reference_pagerank({(b, a) for a, b in links}, distrust, 0.3), abs=2e-4
    )


def test_disconnected_seeds_do_not_affect_scores_and_links_are_not_reshuffled(
    spark, as_if_large, monkeypatch
):
    def capture_plan_and_stage(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return staged(df)

    plans = []
    monkeypatch.setattr(link_graph, "staged", capture_plan_and_stage)
    links_df = frame(
        spark, "source string, target string", [("a", "b"), ("b", "c"), ("c", "0")]
    )
    seeds_df = spark.range(5000).selectExpr(
        "string(id) AS host", "0.0 AS trust", "1.0 AS distrust"
    )
    scores_df = (
        compute_host_reputation(links_df, seeds_df)
        .where("host IN ('a', 'b', 'c')")
        .select("host", "distrust")
    )
    assert dict(scores_df.collect()) == pytest.approx(
        {"a": 0.85**3, "b": 0.85**2, "c": 0.85}
    )
    # Only the scores are shuffled: by node, then by adjacency-list chunk, then by target node.
    assert plans[-1].count("ENSURE_REQUIREMENTS") == 3


def test_selects_longest_matching_rule_for_host_with_many_rules(spark, as_if_large):
    rng = random.Random(5)

    def make_host_path(max_path_length: int) -> str:
        host = rng.choice(["big.test", "big.test", "www.big.test", "test"])
        return f"{host}/{''.join(rng.choices('ab/é😀', k=rng.randint(3, max_path_length)))}"

    rules = {make_host_path(7): rng.choice(["allow", "block"]) for _ in range(3000)}
    urls = [f"http://{make_host_path(10)}" for _ in range(200)]
    rules_df = frame(spark, "rule string, verdict string", list(rules.items()))
    classified_df = classify_pages(pages(spark, enumerate(urls)), rules_df).select(
        "page_id", "host", "path", "rule"
    )
    assert count_rows(classified_df) == Counter(
        (page_id, *reference_rule_match(url, rules)) for page_id, url in enumerate(urls)
    )


def test_falls_back_to_host_reputation_when_no_rule_matches(spark):
    pages_df = pages(
        spark,
        [
            (1, "http://farm.test/", build_links_html("a.spam.test", "b.spam.test")),
            (2, "http://feeder.test/", build_links_html("farm.test")),
            (3, "http://library.test/", build_links_html("news.test")),
            (4, "http://news.test/", build_links_html("c.spam.test")),
            (5, "http://b.spam.test/", build_links_html("victim.test")),
            (6, "http://victim.test/"),
            (7, "http://farm.test/about"),
        ],
    )
    rules_df = create_rules_df(
        spark,
        {"spam.test": "block", "library.test/": "allow", "farm.test/about": "allow"},
    )
    actual = {
        row.page_id: row[4:] for row in classify_pages(pages_df, rules_df).collect()
    }
    expected = {
        1: ("block", 0.5, 1.7),
        2: ("block", 0, 1.7 * 0.85),
        3: ("allow", 1, 0.85**2),
        4: ("allow", 0.85, 0.85),
        5: ("block", 0.85 / 4, 1),
        6: ("allow", 0.85**2 / 4, 0),
        7: ("allow", 0.5, 1.7),
    }
    assert actual == {
        page_id: pytest.approx(values) for page_id, values in expected.items()
    }
    allowed_df = drop_blocked_pages(pages_df, rules_df)
    assert allowed_df.schema == pages_df.schema and count_rows(
        allowed_df
    ) == count_rows(pages_df.where("page_id IN (3, 4, 6, 7)"))


def test_extracts_only_followable_links_to_external_hosts(spark):
    html = f"""<A class=x\nHREF = 'HTTP://One.test?q'>1</A> <a href=//two.test>2</a> <a href="https://one.test#again">
        <a href="/relative"> <a href="mailto:a@b.test"> <a href="http://own.test/"> <a data-href="http://data.test/">
        <abbr href="http://abbr.test/"> <!-- {build_links_html("comment.test")} --> <script>'{build_links_html("script.test")}'</script>
        <a href="http://paid.test/" rel="noopener sponsored"> <a rel=nofollow href="http://unknown.test/">
        {make_random_text(1, 200_000)} {build_links_html("three.test")} <!-- never closed {build_links_html("open.test")} {"<!-- " * 50_000}"""
    links_df = extract_host_links(
        pages(
            spark,
            [
                (1, "http://own.test/", html),
                (2, None, html),
                (3, "http://own.test/", None),
            ],
        )
    )
    assert count_rows(links_df) == Counter(
        ("own.test", f"{name}.test") for name in ("one", "two", "three")
    )


def test_edge_case_rows(spark, as_if_large):
    # Each case is a URL with its expected host, path, rule and verdict.
    cases = [
        *(
            (url, ("", "", None, "allow"))
            for url in (None, "", "example.net/de/", "://")
        ),
        ("file:///en/", ("", "/en/", None, "allow")),
        (
            "HTTP://WWW.Example.NET/en/A?b/c",
            ("www.example.net", "/en/A", "example.net/en/", "allow"),
        ),
        (
            "http://www.example.net/EN/#/en/",
            ("www.example.net", "/EN/", "net/", "block"),
        ),
        ("http://notexample.net/en/", ("notexample.net", "/en/", "net/", "block")),
        (
            "http://bare.net?next=http://example.com/de/",
            ("bare.net", "", None, "allow"),
        ),
        ("http://İÇ.Org/fr/\n", ("İÇ.org", "/fr/\n", "org/fr/", "allow")),
        ("http://example.net:80/", ("example.net:80", "/", None, "allow")),
        ("http://a.tie/b/", ("a.tie", "/b/", "tie/b/", "block")),
        ("http://example.com/de", ("example.com", "/de", None, "block")),
        *[
            (
                "http://example.com/de/",
                ("example.com", "/de/", "example.com/de/", "block"),
            )
        ]
        * 30,
        (
            f"http://{'a.' * 100_000}net/",
            (f"{'a.' * 100_000}net", "/", "net/", "block"),
        ),
    ]
    rules = [
        *URL_RULES.items(),
        ("a.tie/", "allow"),
        ("tie/b/", "block"),
        ("net/", "block"),
        ("org/fr/", "maybe"),
    ]
    rules = frame(
        spark,
        "rule string, verdict string",
        [*rules, (None, "block"), ("/", "block"), ("org/", None)],
    )
    ids = [None, *(number // 2 for number in range(1, len(cases)))]
    classified_df = classify_pages(
        pages(spark, [(page_id, url) for page_id, (url, _) in zip(ids, cases)]), rules
    )
    assert count_rows(classified_df.drop("trust", "distrust")) == Counter(
        (page_id, *row) for page_id, (_, row) in zip(ids, cases)
    )


def test_sample_matches_reference_and_plans_use_no_python_udfs(
    spark, sample, monkeypatch
):
    staged_dfs = []
    for module in (url_filter, link_graph):
        monkeypatch.setattr(
            module, "staged", lambda df: staged_dfs.append(df) or staged(df)
        )
    report = url_report(spark, str(sample))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*staged_dfs, report]
    )
    assert not re.search("Python|Pandas|Arrow|RDD|CartesianProduct|NestedLoop", plans)

    # The sample has no cross-host links, so each host's scores equal its seed weights.
    rule_matches = [
        (page_id, *reference_rule_match(url, URL_RULES))
        for page_id, url in read_sample_rows(sample, "pages", "page_id", "url")
    ]
    expected = Counter()
    for page_id, host, path, rule in rule_matches:
        verdicts = [
            URL_RULES.get(other[3]) for other in rule_matches if other[1] == host
        ]
        trust, distrust = (
            verdicts.count(verdict) / len(verdicts) for verdict in ("allow", "block")
        )
        verdict = URL_RULES.get(rule, "block" if distrust - trust > 0.3 else "allow")
        expected[page_id, host, path, rule, verdict, trust, distrust] += 1
    assert count_rows(report) == expected and {row[3] for row in expected} == {
        *URL_RULES,
        None,
    }


@pytest.mark.parametrize(
    ("rows", "rules"),
    [([], URL_RULES), ([(1, "http://a.net/", build_links_html("b.net"))], {})],
)
def test_empty_pages_or_rules(spark, rows, rules):
    classified_df = classify_pages(pages(spark, rows), create_rules_df(spark, rules))
    assert [row.verdict for row in classified_df.collect()] == ["allow"] * len(rows)
