"""E-mail addresses, IP addresses, card and phone numbers in texts, also when they are disguised.

Identifiers are looked for in the text as it is and again after its disguises have been undone. What
the second look finds is mapped back to the source, so spans and redactions fit the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length

from lakewarden.llm.disguises import (
    PII_PREFILTER_PATTERN,
    Transducer,
    normalise,
    standard_transducers,
)
from lakewarden.session import repartition_small_scan

SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, is_disguised: boolean>>"
)
SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "is_disguised": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """Code points `start` up to `end`. It `is_disguised` if the text as it is does not show it."""

    kind: str
    start: int
    end: int
    is_disguised: bool


class Detector:
    """The leftmost non-overlapping matches of ``{head}{rest}`` that are valid."""

    def __init__(
        self, head: str, rest: str, is_valid: Callable[[str], bool] = bool
    ) -> None:
        self._anywhere = re.compile(head + rest)
        # Trying only the start of a run of `head` characters keeps long runs linear.
        run_start = f"(?<!{head})" if rest.startswith("+") else ""
        self._at_run_start = re.compile(run_start + head + rest)
        self._is_valid = is_valid

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        position = 0
        while found := self._anywhere.match(
            text, position
        ) or self._at_run_start.search(text, position):
            if self._is_valid(found[0]):
                yield found.span()
            position = found.end()


def _extract_digits(number: str) -> str:
    return re.sub("[^0-9]+", "", number)


def _is_ip_address(address: str) -> bool:
    parts = (part.lstrip("0") for part in address.split("."))
    return all((len(part), part) <= (3, "255") for part in parts)


def _is_card_number(number: str) -> bool:
    digits = _extract_digits(number)[::-1]
    luhn_terms = (
        sum(divmod(int(digit) << place % 2, 10)) for place, digit in enumerate(digits)
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone_number(number: str) -> bool:
    return 9 <= len(_extract_digits(number)) <= 15


DETECTORS = {
    "email": Detector("[A-Za-z0-9._%+-]", r"+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": Detector("[0-9]", r"+(?:\.[0-9]+){3}", _is_ip_address),
    "card": Detector("[0-9]", "(?:[ -]?[0-9])+", _is_card_number),
    "phone": Detector(r"\+", "[0-9][ ().0-9-]+[0-9]", _is_phone_number),
}
PII_KINDS = tuple(DETECTORS)


def find_pii_spans(text: str, transducers: Sequence[Transducer]) -> list[Span]:
    """All identifiers in `text`, by start and then in the order of `KINDS`. They may overlap."""
    found = {
        (kind, *span): False
        for kind in PII_KINDS
        for span in DETECTORS[kind].spans(text)
    }
    normalised = normalise(text, transducers)
    if normalised.text != text:
        for kind in PII_KINDS:
            for span in DETECTORS[kind].spans(normalised.text):
                found.setdefault((kind, *normalised.source_span(*span)), True)
    spans = (Span(*place, is_disguised) for place, is_disguised in found.items())
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def redact_spans(text: str, spans: Sequence[Span]) -> str:
    """`text` with a placeholder such as ``<EMAIL>`` for each span, or for several that overlap."""
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += text[position : span.start], f"<{span.kind.upper()}>"
        position = max(position, span.end)
    return "".join(parts) + text[position:]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with `spans`: the `Span`s of each whole `text`. Nothing is shuffled.

    A null or empty text has none. Every row is kept, also a repeated one, and a column `spans` is
    replaced.
    """
    transducers = standard_transducers()

    @arrow_udf(SPANS_TYPE)
    def personal_data(texts: pa.Array) -> pa.Array:
        rows: list = [()] * len(texts)
        for number in pc.indices_nonzero(_matches_prefilter(texts)).to_pylist():
            rows[number] = find_pii_spans(texts[number].as_py(), transducers)
        return pa.array(rows, SPANS_ARROW_TYPE)

    # Marked so, the search is not run again for each filter on its result.
    return repartition_small_scan(docs).withColumn(
        "spans", personal_data.asNondeterministic()("text")
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with placeholders in `text` for all that `find_personal_data` finds.

    A null text stays null. `n_chars`, if there is such a column, follows a text that has changed.
    Every row and every other column is kept as it is.
    """
    transducers = standard_transducers()

    @arrow_udf("string")
    def changed_text(texts: pa.Array) -> pa.Array:
        rows: list = [None] * len(texts)
        for number in pc.indices_nonzero(_matches_prefilter(texts)).to_pylist():
            text = texts[number].as_py()
            if spans := find_pii_spans(text, transducers):
                rows[number] = redact_spans(text, spans)
        return pa.array(rows, pa.string())

    changed = changed_text("text")
    updates = {"text": coalesce(changed, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(length(changed), "n_chars")
    return repartition_small_scan(docs).withColumns(updates)


def _matches_prefilter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).fill_null(False)
