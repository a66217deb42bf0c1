import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from crm_lake.llm.queries import URL_RULES, url_verdicts
from crm_lake.llm.shift_and import GlobAutomaton
from crm_lake.llm.url_filter import UrlRule, apply_url_rules
from tests.llm.support import assert_matches_duckdb, documents
from tests.support import rows

SCHEMA = "page_id long, url string"


def pattern_to_regex(pattern: str) -> re.Pattern:
    wildcards = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
    tokens = re.findall(r"\\.|\*\*|.", pattern)
    return re.compile(
        "".join(wildcards.get(token) or re.escape(token[-1]) for token in tokens)
    )


def test_automaton_matches_regex_across_multiple_state_words():
    rng = random.Random(1)
    tokens = ["a", "b", "/", "é", "a", "b", "*", "**", "?", "\\*"]
    patterns = [
        "".join(rng.choices(tokens, k=rng.randint(4, 9))) for _ in range(150)
    ] + ["ab" * 70, ""]
    texts = [
        "".join(rng.choices("ab/é*語", k=rng.randint(0, 9))) for _ in range(3000)
    ] + ["ab" * 70, "ab" * 69]
    regexes = [pattern_to_regex(pattern) for pattern in patterns]
    expected = [
        next((i for i, regex in enumerate(regexes) if regex.fullmatch(text)), -1)
        for text in texts
    ]
    assert (
        GlobAutomaton(patterns).first_match(pa.array(["skipped", *texts])[1:]).tolist()
        == expected
    )
    assert len(set(expected)) > 40 and -1 in expected
    assert GlobAutomaton([]).first_match(pa.array(["a", None])).tolist() == [-1, -1]


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/es/" + "x" * 20_000
    cases = {
        "https://a.com/x": ("a.com", "/x", "com/", "allow"),
        "http://Blog.EXAMPLE.com/en/1?x=/fr/#y": (
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://a.org/b.net/es/": ("a.org", "/b.net/es/", None, "allow"),
        "http://net/fr/a\nb": ("net", "/fr/a\nb", "net/fr/", "block"),
        "http://a.net?u=http://b.net/es/": ("a.net", "", None, "allow"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        f"x://a.net{long_path}": ("a.net", long_path, "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = documents(spark, [(None, url) for url in cases] * 2, SCHEMA).withColumn(
        "host", lit(1)
    )
    actual = rows(
        apply_url_rules(pages_df, URL_RULES), "url", "host", "path", "rule", "verdict"
    )
    assert (
        len(actual) == 2 * len(cases)
        and {url: tuple(rest) for url, *rest in actual} == cases
    )


def test_wildcards_tie_breaking_and_default_verdict(spark):
    rules = [
        UrlRule("allow", "ad?.org"),
        UrlRule("block", "ads.*rg"),
        UrlRule("allow", "*", "/**.pdf"),
        UrlRule("allow", "io", ""),
    ]
    urls = [
        "http://ads.org/",
        "http://x.adx.org/",
        "http://a.b/c/d.pdf",
        "http://a.io",
        "http://a.iox",
    ]
    result_df = apply_url_rules(
        documents(spark, list(enumerate(urls)), SCHEMA), rules, default="block"
    )
    assert rows(result_df, "page_id", "rule", "verdict") == [
        (0, "ads.*rg/", "block"),
        (1, "ad?.org/", "allow"),
        (2, "*/**.pdf", "allow"),
        (3, "io", "allow"),
        (4, None, "block"),
    ]
    assert apply_url_rules(documents(spark, [], SCHEMA), rules).isEmpty()
    with pytest.raises(ValueError):
        UrlRule("maybe", "a.org")


def test_sample_url_verdicts_match_duckdb(spark, sample_dir):
    assert_matches_duckdb(spark, url_verdicts, sample_dir)
