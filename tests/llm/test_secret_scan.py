"""Test the trigram-indexed secret scan against a full regex scan. All credentials are fake."""

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closewatch.llm import trigram_index
from closewatch.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from closewatch.llm.trigram_queries import MATCH_ALL, AllOf, Query, build_trigram_query
from tests.builders import values
from tests.comparison import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, generate_text

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
TEXTS = [
    *EDGE_CASE_TEXTS,
    f'😀 é Token = "{HEX}" and API_KEY:abcdef, apikey=short',
    f"secret='{ACCESS}' {ACCESS[:-1]} {HEX[:23]} {HEX[:24]}",
    'token:token:abcdefg paſſword=abcdefg toKen=abcdefg İpasswd" =  made.up',
    f"ghp_{'Z' * 36} xoxb-made-up-for-test sk_live_{'Z' * 16} AIza{'Z' * 35}",
    f"Bearer {'Z' * 20} eyJmadeupxx.eyJmadeupxx.madeupxx db://user:madeup@host",
    "-----BEGIN RSA PRIVATE KEY-----\nMADEUP==\n-----END RSA PRIVATE KEY----- after",
    f"{generate_text(Random(1), 20_000)} {f'é password={HEX} ' * 2000}",
]


def by_brute_force(text: str | None, rules=DEFAULT_RULES) -> list[tuple]:
    return sorted(
        (match.start(), rule_index, match.end(), rule.kind, match.start(rule.group))
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def matches_query(query: Query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


PIECES = st.sampled_from(["abc", "Bca", "a", "[ab]", "[^a]", ".", "é", r"\d"])
PATTERNS = st.recursive(
    PIECES,
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format, inner, st.sampled_from(["?", "{0,2}", "{1,3}", "{2}", "{4}"])
    ),
    max_leaves=8,
)


@given(
    PATTERNS.flatmap(
        lambda pattern: st.tuples(st.just(pattern), st.from_regex(pattern))
    )
)
@settings(deadline=None, database=None)
def test_trigram_query_has_no_false_negatives(case):
    pattern, text = case
    assert matches_query(build_trigram_query(pattern), text)


def test_only_rules_without_required_trigrams_need_full_scan():
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in DEFAULT_RULES}
    assert [kind for kind, query in queries.items() if query == MATCH_ALL] == ["hex"]
    assert queries["access"] == AllOf(frozenset({"aki", "kia"}))
    assert not matches_query(queries["assign"], "a pass, a word, an api and a key")


def test_findings_match_brute_force_without_python_udfs(spark):
    result = find_secrets(documents(spark, TEXTS))
    expected = list(map(by_brute_force, TEXTS))
    assert column(result, "findings") == expected
    assert {finding[3] for findings in expected for finding in findings} == {
        r.kind for r in DEFAULT_RULES
    }
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_null_duplicate_and_negative_ids_do_not_affect_findings(spark):
    texts = [ACCESS, "clean", ACCESS, "clean", ACCESS, ACCESS]
    result = find_secrets(
        documents(spark, texts, [None, None, 7, 7, 7, -1]), keep=["text"]
    )
    assert (
        values(result, "text", "size(findings)")
        == [(ACCESS, 1)] * 4 + [("clean", 0)] * 2
    )


@pytest.mark.parametrize("pattern", ["(one|six) t[hw]", "[xy]+"])
def test_prebuilt_full_index_supports_new_rules(spark, pattern):
    docs = documents(spark, EDGE_CASE_TEXTS)
    rules = [SecretRule("new", pattern)]
    result = find_secrets(docs, rules, index=trigram_index.build_index(docs))
    assert column(result, "findings") == [
        by_brute_force(text, rules) for text in EDGE_CASE_TEXTS
    ]


def test_candidates_are_the_intersection_of_postings(spark):
    docs = documents(spark, ["aki", "kia aki", "kia", "AKIA"], [0, 1, 2, 67])
    index = trigram_index.build_index(docs)
    assert values(
        trigram_index.find_candidates(index, [build_trigram_query("AKIA")])
    ) == [(0, [2]), (1, [8])]


def test_redaction_masks_all_secrets_and_preserves_other_text(spark):
    docs = documents(spark, TEXTS)
    redacted = redact_secrets(docs, mask="<>")
    redacted_texts = column(redacted, "text")

    assert redacted.columns == docs.columns
    assert redacted_texts[: len(EDGE_CASE_TEXTS)] == EDGE_CASE_TEXTS
    assert (
        redacted_texts[len(EDGE_CASE_TEXTS)]
        == '😀 é Token = "<>" and API_KEY:<>, apikey=short'
    )
    assert not any(map(by_brute_force, redacted_texts))
