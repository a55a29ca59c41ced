"""All addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewarden.llm import pii, queries
from lakewarden.llm.disguises import PII_PREFILTER_PATTERN, standard_transducers
from tests.llm.corpus import documents, make_edge_case_rows
from tests.plain_zone import read_rows
from tests.support import assert_rows_equal, get_physical_plan

TRANSDUCERS = standard_transducers()
FRAGMENTS = st.lists(
    st.sampled_from(
        [
            *"@.-_+() a1\n",
            "255",
            "256",
            "1.2.3",
            "a.b",
            "4111111111111111",
            "555 010 0199",
        ]
        + [
            " at ",
            " dot ",
            "[at]",
            "(dot)",
            "one",
            "TWO ",
            "plus ",
            "＠",
            "٣",
            "\N{SOFT HYPHEN}",
        ]
        + [
            "&#64;",
            "&commat;",
            "&#1;",
            "%40",
            " -at- ",
            "double ",
            "oh ",
            "l",
            "a b c ",
            "4111/",
        ]
    )
).map("".join)


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        reversed_digits = extract_digits(value)[::-1]
        doubled = extract_digits(
            "".join(str(2 * digit) for digit in reversed_digits[1::2])
        )
        return (
            12 <= len(reversed_digits) <= 19
            and sum(reversed_digits[::2] + doubled) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(database=None, deadline=None, max_examples=1000)
@given(FRAGMENTS)
def test_unobfuscated_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = pii.find_pii_spans(text, TRANSDUCERS)
    assert [span[:3] for span in spans if not span.is_disguised] == reference_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert (
        not spans
        or pc.match_substring_regex(pa.scalar(text), PII_PREFILTER_PATTERN).as_py()
    )


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "ada [at] example [dot] org"),
        ("email", "ada(AT)mail(.)example{Dot}org"),
        ("email", "ada dot quill at example dot org"),
        ("email", "ada @ example . org"),
        ("email", "ada [ät] example punkt org"),
        ("email", "ａｄａ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
        (
            "email",
            "\N{CYRILLIC SMALL LETTER A}da@ex\N{CYRILLIC SMALL LETTER A}mple.org",
        ),
        ("email", "ada\N{ZERO WIDTH SPACE}@\N{SOFT HYPHEN}example.org"),
        ("email", "&#97;da&#x40;example&period;org"),
        ("email", "ada&commat;example.org"),
        ("email", "ada%40example%2Eorg"),
        ("email", "a d a @ e x a m p l e . o r g"),
        ("email", "ada -at- example *dot* org"),
        ("email", "ada  [at]  example\n[dot]  org"),
        ("email", "ada at\nexample dot\r\norg"),
        ("ip", "l92.0.2.1O"),
        ("ip", "192[.]0[.]2[.]1"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "١٩٢.٠.٢.١"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "𝟒𝟏𝟏𝟏–𝟏𝟏𝟏𝟏–𝟏𝟏𝟏𝟏–𝟏𝟏𝟏𝟏"),
        ("card", "4lll 1111 1111 111I"),
        ("card", "4111/1111/1111/1111"),
        ("card", "4111 - 1111 - 1111 - 1111"),
        ("phone", "+44 double seven double-oh nine Double 0 one two three"),
        ("phone", "plus one triple five oh one oh oh one nine nine"),
        ("phone", "plus one five five five, zero one zero, zero one nine nine"),
        ("phone", "+49 fünf fünf fünf 010 null 199"),
    ],
)
def test_redacts_obfuscated_pii_in_original_text(kind, disguised):
    text = f"😀 one two\N{ZERO WIDTH SPACE} dot me: {disguised}, thanks"
    expected = text.replace(disguised, f"<{kind.upper()}>")
    assert pii.redact_spans(text, pii.find_pii_spans(text, TRANSDUCERS)) == expected
    assert pc.match_substring_regex(pa.scalar(disguised), PII_PREFILTER_PATTERN).as_py()


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org, or meet me at the dot on the map.",
        "One, two, three, four: version 1.2.3 has 300.1.1.1 and 4111111111111112.",
        "See stay-at-home.org for 20%40 off, a b c d e f g. Oh, oh, a double one, a trİple one!",
        "Volumes 2001/2002/2003/2006 hold 10l of oil.",
        "The temperature was plus one at noon. Someone atones.",
    ],
)
def test_no_false_positives_in_ordinary_text(text):
    assert pii.find_pii_spans(text, TRANSDUCERS) == []


def test_redacts_adjacent_numbers_separately():
    text = "+1 (555) 010-0199 4111111111111111 192.0.2.1."
    assert (
        pii.redact_spans(text, pii.find_pii_spans(text, TRANSDUCERS))
        == "<PHONE> <CARD> <IP>."
    )


@pytest.mark.parametrize(
    "unit", ["a", "7", "1.", "+1 ", "one ", " ", "a at ", "a@", "l", "a "]
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    assert all(
        span.kind == "ip" for span in pii.find_pii_spans(unit * 100_000, TRANSDUCERS)
    )


def test_personal_data_spans_query_matches_reference(spark, sample_dir):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        spans = reference_spans(row["text"])
        counts = [sum(span[0] == kind for span in spans) for kind in pii.PII_KINDS]
        serialised_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        expected.append(
            (row["doc_id"], *counts, sha256(serialised_spans.encode()).hexdigest())
        )
    assert_rows_equal(
        queries.personal_data_spans(spark, sample_dir).drop("spans"), expected
    )


def test_redaction_changes_only_texts_with_personal_data(spark):
    docs_df = documents(
        spark, [*make_edge_case_rows(), (1, "Ask ada [at] example.org!")]
    )
    redacted_df = pii.redact_personal_data(docs_df)
    assert (
        redacted_df.dtypes == docs_df.dtypes
        and get_physical_plan(redacted_df).count("changed_text(") == 1
    )
    expected = [
        *((*row, None) for row in make_edge_case_rows()),
        (1, "Ask <EMAIL>!", 12),
    ]
    assert_rows_equal(redacted_df.select("doc_id", "text", "n_chars"), expected)
    spans_df = pii.find_personal_data(docs_df).selectExpr("doc_id", "inline(spans)")
    assert_rows_equal(spans_df, [(1, "email", 4, 24, True)])
    assert pii.redact_personal_data(documents(spark, [])).collect() == []
