"""PII detection: plain matches agree with reference regexes, obfuscated ones map to source offsets.

All addresses and numbers here are synthetic.
"""

from __future__ import annotations

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from branchwise.llm.documents import read_table
from branchwise.llm.personal_data import find_pii
from branchwise.llm.queries import personal_data
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def is_card(text, digits):
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(value - 9 * (value > 9) for value in weighted) % 10 == 0
    )


RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 9 <= len(digits) <= 15),
}
TEXT_FRAGMENTS = [
    *"a@.+-_ (0é",
    "b.c",
    "255",
    "256",
    "1.2",
    "4111111111111111",
    "+1 555",
    " at ",
    "two",
]


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_plain_pii_matches_reference_patterns(text):
    assert [span[:3] for span in find_pii(text) if not span[3]] == find_reference_spans(
        text
    )


@pytest.mark.parametrize(
    "text", ["a@b.c_d@e.f", "a@b.c@d.e", "@a.b@c.d", "1.2.3.4.5.6.7.8", "9.1.2.300"]
)
def test_adjacent_pii_is_matched_left_to_right(text):
    assert [span[:3] for span in find_pii(text)] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo.doe [at] example [dot] com"),
        ("email", "Jo(AT)example.org"),
        ("email", "jo dot doe at mail dot example dot com"),
        ("email", "jo @ example.com"),
        ("email", "jo arroba example punto es"),
        ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
        ("email", "jo@еxаmple.c\u200bom"),
        ("email", "oﬃce＠example.com"),
        ("email", "&#106;o&#x40;example&period;co&#109;"),
        ("email", "jo%40example%2Ecom"),
        ("email", "jo -at- example -dot- com"),
        ("email", "jo  [at]\nexample  [dot]  com"),
        ("email", "jo at\nexample dot com"),
        ("ip", "192[.]0[.]2[.]1"),
        ("ip", "one nine two dot zero dot two dot 17"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "٤١١١ ١١١١ ١١١١ ١١١١"),
        ("card", "4111–1111\xa01111\u200d1111"),
        ("card", "4111 dash 1111 hyphen one, one, one, one dash 1111"),
        ("phone", "plus one 202 five five five 0143"),
        ("phone", "plus one two oh two triple five oh one double four"),
        ("phone", "+vier neun null drei null eins zwei drei fünf"),
        ("phone", "＋𝟏 (202) 555-0143"),
    ],
)
def test_obfuscated_pii_maps_to_exact_source_offsets(kind, disguise):
    # Every transducer expands or shrinks part of this prefix, which shifts the offsets.
    prefix = "&#304;&#1; İ ﬁ\u200b 🙂 seven, a [dot] b: "
    spans = find_pii(f"{prefix}{disguise}, and so on")
    assert spans == [(kind, len(prefix), len(prefix) + len(disguise), True)]


@pytest.mark.parametrize(
    "text",
    [
        "Meet me at example.com at one or two.",
        "We sold 3 @ 4.50 each, at some point later.",
        "Oh, stay-at-home.com is up 5%40.5 plus oh so much: double or nothing &#9999999;",
        "un 4111111111111112 and four one one two 1111 1111 1111",
    ],
)
def test_ordinary_prose_has_no_false_positives(text):
    assert find_pii(text) == []


def test_plain_email_has_no_duplicate_partial_match():
    assert find_pii("a%40b@example.com") == [("email", 0, 17, False)]


def test_long_runs_take_linear_time():
    runs = [
        "a" * 300_000,
        "1" * 300_000,
        "@a.b " * 60_000,
        "one " * 75_000,
        " at a" * 60_000,
    ]
    runs += [" " * 300_000, "&#1" * 100_000, "double " * 40_000]
    start_time = time.process_time()
    assert find_pii("\n".join(runs)) == []
    assert find_pii("0" * 9000 + ".0.0.1") == [("ip", 0, 9006, False)]
    assert time.process_time() - start_time < 20


def test_report_matches_reference_on_sample_and_edge_cases(spark, sample_dir, tmp_path):
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "🙂 a@b.cd"),
        *[(1, "x [at] y.de, 192.0.2.1")] * 2,
    ]
    rows = [
        *map(tuple, read_table(spark, sample_dir).select("doc_id", "text").collect()),
        *edge_cases,
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    expected = []
    for doc_id, text in rows:
        spans = find_reference_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        obfuscated = "email:0:11," if "[at]" in (text or "") else ""
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (doc_id, *counts, digest, obfuscated + serialized, int(bool(obfuscated)))
        )
    actual = map(tuple, personal_data(spark, str(tmp_path)).collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_table_produces_empty_report(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert personal_data(spark, str(tmp_path)).isEmpty()
