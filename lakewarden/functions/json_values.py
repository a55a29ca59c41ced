"""Strict JSON parsing for documents of any size, preserving the raw text of each value.

Spark's parsers reject large documents, ignore trailing content and reformat numbers. Instead, a
Python scanner validates the input and splits it into raw member values, which built-in expressions
then cast. If an object has duplicate keys, the last value is used.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, explode

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBERS_ARROW_TYPE = pa.map_(pa.string(), pa.string())
# Restrict `from_json` to standard JSON and lift its string and number length limits.
STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    f"'maxStringLen', '{2**31 - 1}', 'maxNumLen', '{2**31 - 1}')"
)

_WHITESPACE = r"[ \t\n\r]*"
_DELIMITER_PATTERN = re.compile(rf"{_WHITESPACE}([\[\]{{}},]|\Z){_WHITESPACE}")
_MEMBER_NAME_PATTERN = re.compile(
    rf'"([^"\\\x00-\x1f]*(?:\\.[^"\\\x00-\x1f]*)*)"{_WHITESPACE}:{_WHITESPACE}'
)
_STRING_OR_WHITESPACE_PATTERN = re.compile(r'("[^"\\]*(?:\\.[^"\\]*)*")|[ \t\n\r]+')

Members = dict[str, str]


class _JsonScanner:
    """Left-to-right JSON scanner that raises ValueError on anything but standard JSON."""

    def __init__(self) -> None:
        def reject_constant(constant: str) -> None:
            raise ValueError(f"{constant} is not JSON")

        self._decoder = json.JSONDecoder(
            parse_float=str, parse_int=str, parse_constant=reject_constant
        )

    def object_members(self, text: str) -> Members:
        members, end = self._object(text, _match_delimiter(text, 0, "{").end())
        _match_delimiter(text, end, "")
        return members

    def array_of_objects(self, text: str) -> list[tuple[str, Members]]:
        objects = []
        position = _match_delimiter(text, 0, "[").end()
        if text.startswith("]", position):
            _match_delimiter(text, position + 1, "")
            return objects
        while True:
            members, end = self._object(
                text, _match_delimiter(text, position, "{").end()
            )
            objects.append((_compact_json(text[position:end]), members))
            delimiter = _match_delimiter(text, end, ",", "]")
            position = delimiter.end()
            if delimiter[1] == "]":
                _match_delimiter(text, position, "")
                return objects

    def _object(self, text: str, position: int) -> tuple[Members, int]:
        """Parse an object from `position`, just past its '{'; return its members and end offset."""
        members: Members = {}
        if text.startswith("}", position):
            return members, position + 1
        while name_match := _MEMBER_NAME_PATTERN.match(text, position):
            try:
                _, end = self._decoder.raw_decode(text, name_match.end())
            except RecursionError:
                break
            name = name_match[1]
            value = text[name_match.end() : end]
            name = _decoded(f'"{name}"') if "\\" in name else name
            members[name] = (
                _STRING_OR_WHITESPACE_PATTERN.sub(r"\1", value)
                if value[0] in "[{"
                else value
            )
            delimiter = _match_delimiter(text, end, ",", "}")
            if delimiter[1] == "}":
                return members, delimiter.end(1)
            position = delimiter.end()
        raise ValueError(f"No member at character {position}")


def split_json_arrays(
    documents: pa.Array,
) -> Iterator[list[tuple[str, Members]] | None]:
    """Yield, for each binary document, a list of its objects as (single-line JSON, members) pairs.

    Yields None unless the document is exactly one complete UTF-8 JSON array of objects.
    """
    scanner = _JsonScanner()
    for document in documents:
        try:
            yield scanner.array_of_objects(str(document.as_buffer() or b"", "utf-8"))
        except ValueError:
            yield None


def json_object_to_map(json_col: str) -> Column:
    """Parse a JSON object into a map, decoding values like `json_text`; null for other input."""

    @arrow_udf("map<string,string>")
    def parse_objects(documents: pa.Array) -> pa.Array:
        scanner, rows = _JsonScanner(), []
        for json_bytes in documents.to_pylist():
            try:
                members = scanner.object_members(str(json_bytes or b"", "utf-8"))
                rows.append(
                    [(name, _decoded(value)) for name, value in members.items()]
                )
            except ValueError:
                rows.append(None)
        return pa.array(rows, MEMBERS_ARROW_TYPE)

    return evaluate_once(parse_objects(col(json_col).cast("binary")))


def without_elements(document: str, positions: str) -> Column:
    """Remove the objects at `positions` from a JSON array; a no-op if `positions` is null.

    The remaining objects keep their original text and are written one per line.
    """

    @arrow_udf("binary")
    def drop_objects(documents: pa.Array, position_lists: pa.Array) -> pa.Array:
        scanner = _JsonScanner()
        results = documents.to_pylist()
        for row_index, row_positions in enumerate(position_lists.to_pylist()):
            if row_positions is not None:
                objects, to_drop = scanner.array_of_objects(
                    results[row_index].decode()
                ), set(row_positions)
                remaining = (
                    text for i, (text, _) in enumerate(objects) if i not in to_drop
                )
                results[row_index] = ("[" + ",\n".join(remaining) + "]").encode()
        return pa.array(results, pa.binary())

    return drop_objects(col(document).cast("binary"), positions).cast("string")


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive `expr` once per row instead of inlining it into downstream filters."""
    return explode(array(expr))


def from_strict_json(json_expr: str, data_type: str) -> str:
    """Build a SQL expression that parses `json_expr` with `STRICT_OPTIONS`."""
    return f"from_json({json_expr}, '{data_type}', {STRICT_OPTIONS})"


def json_text(value: str) -> str:
    """Build SQL that decodes a JSON string, maps JSON null to NULL and leaves other values raw."""
    decoded = from_strict_json(f"'[' || {value} || ']'", "array<string>")
    return rf"""CASE WHEN NOT startswith({value}, '"') THEN nullif({value}, 'null')
                     WHEN NOT contains({value}, '\\') THEN substr({value}, 2, length({value}) - 2)
                     ELSE {decoded}[0] END"""


def json_field(record: str, name: str, data_type: str) -> Column:
    """Extract a field from a map of raw JSON values; null if missing, null or of the wrong type.

    Any value can be read as a string, but only a JSON number as a double (not ``"12"`` or ``true``).
    """
    value = f"{record}['{name}']"
    if data_type == "string":
        return F.expr(json_text(value))
    if data_type == "double":
        return F.expr(f"try_cast({value} AS double)")
    return F.expr(
        f"if(startswith({value}, '['), {from_strict_json(value, data_type)}, NULL)"
    )


def _match_delimiter(text: str, position: int, *expected: str) -> re.Match:
    """Match an `expected` delimiter and surrounding whitespace; '' matches the end of input."""
    match = _DELIMITER_PATTERN.match(text, position)
    if not match or match[1] not in expected:
        raise ValueError(f"Expected one of {expected} at character {position}")
    return match


def _compact_json(value: str) -> str:
    """Strip line breaks and indentation, which JSON only allows between tokens."""
    return "".join(line.strip(" \t") for line in value.replace("\r", "").split("\n"))


def _decoded(value: str) -> str | None:
    if value[0] != '"':
        return None if value == "null" else value
    # Unpaired surrogates cannot be encoded as UTF-8. Replace them with '?', as Spark does.
    return (
        json.loads(value).encode(errors="replace").decode()
        if "\\" in value
        else value[1:-1]
    )
