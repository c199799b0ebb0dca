from geomarts.llm.url_rules import judge_urls, mine_rules

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/shop/", "block"), ("com", "/news/", "allow")]


def verdicts(spark, urls, rules=RULES, **mining):
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(table, rules, **mining).collect()}


def test_hosts_paths_and_the_longest_rule(spark):
    found = verdicts(
        spark,
        [
            "https://A.Example.ORG/es/1?x=/en/",
            "http://example.org/fr/#top",
            "http://notexample.org/es/",
            "http://example.org",
            "http://org/x",
            "mailto:someone",
            None,
            "",
            "ftp://ÄB.com/shop/a://b?c#d",
            "https://b.com?next=/shop/",
            "https://b.com#/shop/",
        ],
    )
    assert found == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"),
        1: ("example.org", "/fr/", "org/", "allow"),
        2: ("notexample.org", "/es/", "org/", "allow"),
        3: ("example.org", "", None, "allow"),
        4: ("org", "/x", "org/", "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("Äb.com", "/shop/a://b", "com/shop/", "block"),
        9: ("b.com", "", None, "allow"),
        10: ("b.com", "", None, "allow"),
    }


def test_mined_rules_judge_other_urls(spark):
    labelled = [f"http://h{i}.com/shop/cheap/{i}" for i in range(30)] + [f"http://h{i}.com/news/{i}" for i in range(30)]
    found = verdicts(spark, [*labelled, "http://x.net/cheap/shoes", "http://x.net/news/today", "http://x.net/about"], min_support=0.05)
    assert [found[i][2:] for i in (60, 61, 62)] == [(None, "block"), (None, "allow"), (None, "allow")]


def test_mined_rules_equal_a_count_by_hand(spark):
    words = [["@a", "/x"], ["@a", "/x"], ["@a", "/y"], ["@b", "/x"], ["@b"], []]
    labels = ["block", "block", "allow", "allow", None, "allow"]
    table = spark.createDataFrame(list(zip(words, labels)), "words array<string>, verdict string")
    found = {(tuple(r["words"]), r["verdict"]): round(r["confidence"], 6) for r in mine_rules(table, min_support=0.2, min_confidence=0.6, min_rows=1).collect()}
    wanted = {}
    rows = [(set(w), v) for w, v in zip(words, labels) if v and w]
    for combination in [("@a",), ("@b",), ("/x",), ("/y",), ("/x", "@a"), ("/y", "@a"), ("/x", "@b")]:
        own = [v for w, v in rows if set(combination) <= w]
        for verdict in ("allow", "block"):
            if own.count(verdict) / len(own) >= 0.6:
                wanted[combination, verdict] = round(own.count(verdict) / len(own), 6)
    assert found == wanted


def test_empty_tables_repeated_rows_and_clashing_columns(spark):
    assert verdicts(spark, []) == {}
    assert verdicts(spark, ["http://a.net/x"], rules=[]) == {0: ("a.net", "/x", None, "allow")}
    rows = [("http://a.org/x", "old", 1)] * 3
    table = spark.createDataFrame(rows, "url string, verdict string, _row int")
    found = judge_urls(table, RULES)
    assert found.columns == ["url", "_row", "host", "path", "rule", "verdict"]
    assert [r["verdict"] for r in found.collect()] == ["allow"] * 3
