"""The licences that documents state, recognised sentence by sentence with built-in expressions.

German, Manabe and Inoue, "A sentence-matching method for automatic license identification of source
code files", 2010: legal sentences become identifiers, and rules match sequences of those.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_union,
    concat,
    exists,
    flatten,
    get,
    inline,
    lit,
    lower,
    regexp_instr,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lakewarden.llm import license_rules as known
from lakewarden.llm.license_rules import LicenseRule
from lakewarden.llm.rows import pack_row_struct, text_or_empty
from lakewarden.session import LIGHT_WORK_BYTES, repartition_small_scan

RESULT_COLUMNS = ("licenses", "license_category", "license_sentences")
# A line break alone ends no sentence, because notices are wrapped. Nor does the dot of "v. 2.0".
SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s|\n[ \t#*/\r]*\n"
LEGAL_TEXT_PATTERN = "(?i)" + "|".join(known.LEGAL_STEMS)
# Stands between notices that more than a few other sentences keep apart.
GAP = "Gap"
MAX_SENTENCE_GAP = 3


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = known.RULES
) -> DataFrame:
    """`docs` with the licences that each whole `text` states. Nothing is shuffled.

    `license_sentences` are the identifiers of its known sentences in order. `licenses` are those of
    the `rules` that match them, in the order of the rules. `license_category` is the most
    restrictive of their `CATEGORIES`, or 'none'. Null and empty texts have no licences. Every row
    is kept, also a repeated one, and columns with the names of the results are replaced.
    """
    text = text_or_empty()
    sentences = when(
        text.rlike(LEGAL_TEXT_PATTERN), split(text, SENTENCE_END_PATTERN)
    ).otherwise(array())
    legal = F.filter(
        transform(
            sentences, lambda sentence, n: struct(sentence.alias("text"), n.alias("n"))
        ),
        lambda sentence: sentence["text"].rlike(LEGAL_TEXT_PATTERN),
    )
    identified = transform(
        legal,
        lambda sentence: struct(
            _let(normalise(sentence["text"]), _match_sentence_ids).alias("ids"),
            sentence["n"].alias("n"),
        ),
    )
    sequence = _insert_gap_markers(
        F.filter(identified, lambda sentence: size(sentence["ids"]) > 0)
    )

    def results(ids: Column) -> Column:
        licenses = when(size(ids) > 0, _match_rules(ids, rules)).otherwise(array())
        return _let(
            licenses,
            lambda found: struct(
                found.alias("licenses"),
                _categorise_licenses(found).alias("license_category"),
                array_remove(ids, GAP).alias("license_sentences"),
            ),
        )

    # As a generator's output, the scan runs once per row however its columns are filtered later.
    scanned = repartition_small_scan(docs, LIGHT_WORK_BYTES).select(
        pack_row_struct(docs, replaced=RESULT_COLUMNS),
        inline(transform(array(sequence), results)),
    )
    return scanned.select("row.*", *RESULT_COLUMNS)


def normalise(sentence: Column) -> Column:
    """The normal form of a sentence, with a space at either end."""
    spelled = lower(sentence)
    for pattern, words in known.NORMALISATION_RULES.items():
        spelled = regexp_replace(spelled, pattern, words)
    separators = r"(?:[^\p{L}\p{N}.]|(?<![0-9])\.|\.(?![0-9]))++"
    return regexp_replace(concat(lit(" "), spelled, lit(" ")), separators, " ")


def _let(value: Column, body) -> Column:
    """`body(value)`, with `value` computed once."""
    return transform(array(value), lambda bound: body(bound))[0]


def _match_sentence_ids(sentence: Column) -> Column:
    def holds(words: str) -> Column:
        return sentence.rlike(f" (?:{words}) ")

    def those_held(patterns: dict[str, str], prefix: str = "") -> Column:
        """Each with its place, since a missing full stop can run sentences together."""
        found = array(
            *(
                struct(
                    regexp_instr(sentence, lit(f" (?:{words}) ")).alias("at"),
                    lit(prefix + name).alias("id"),
                )
                for name, words in patterns.items()
            )
        )
        return F.filter(found, lambda match: match["at"] > 0)

    grant_at = regexp_instr(sentence, lit(f" (?:{known.GRANT_PATTERN}) "))
    unknown = array(struct(grant_at.alias("at"), lit(known.UNKNOWN_GRANT).alias("id")))
    grants = _let(
        F.filter(
            those_held(known.LICENSE_NAME_PATTERNS, "Under-"),
            lambda match: match["at"] >= grant_at,
        ),
        lambda named: when((size(named) == 0) & holds("licensed?"), unknown).otherwise(
            named
        ),
    )
    found = concat(
        those_held(known.SENTENCE_PATTERNS),
        when(grant_at > 0, grants).otherwise(array()),
    )
    return when(holds(known.NEGATION_PATTERN), array()).otherwise(
        sort_array(found)["id"]
    )


def _insert_gap_markers(sentences: Column) -> Column:
    """The identifiers of `sentences` (`ids`, `n`) in a row, with a `GAP` between distant ones."""

    def spaced(all_sentences: Column) -> Column:
        def ids(sentence: Column, index: Column) -> Column:
            between = sentence["n"] - get(all_sentences, index - 1)["n"] - 1
            gap = when(between > MAX_SENTENCE_GAP, lit([GAP])).otherwise(array())
            return concat(gap, sentence["ids"])

        return flatten(transform(all_sentences, ids))

    return _let(sentences, spaced)


def _match_rules(ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Try each rule in turn on the sentences that the earlier rules have left."""

    def state(left: Column, found: Column) -> Column:
        return struct(left.alias("left"), found.alias("found"))

    def apply(before: Column, rule: Column) -> Column:
        after = state(
            regexp_replace(before["left"], rule["pattern"], f"<{GAP}>"),
            array_union(before["found"], array(rule["license"])),
        )
        # Looking for a sentence that the rule needs spares compiling its pattern.
        is_possible = before["left"].contains(rule["needed"])
        matches = is_possible & regexp_like(before["left"], rule["pattern"])
        return when(matches, after).otherwise(before)

    spelled = concat(lit("<"), array_join(ids, "><"), lit(">"))
    start = state(spelled, array().cast("array<string>"))
    return aggregate(array(*map(_compile_rule, rules)), start, apply)["found"]


def _compile_rule(rule: LicenseRule) -> Column:
    steps, pattern = rule.sentences.split(), ""
    for step in steps:
        choices = "|".join(map(re.escape, step.rstrip("?").split("|")))
        pattern += f"(?:<(?:{choices})>)" + "?" * step.endswith("?")
    needed = next((f"<{step}>" for step in steps if not set(step) & set("?|")), "")
    return struct(
        lit(rule.license).alias("license"),
        lit(pattern).alias("pattern"),
        lit(needed).alias("needed"),
    )


def _categorise_licenses(licenses: Column) -> Column:
    def any_like(pattern: str) -> Column:
        return exists(licenses, lambda name: name.rlike(pattern))

    category = when(size(licenses) == 0, "none")
    for name, pattern in known.CATEGORIES.items():
        category = category.when(any_like(pattern), name)
    return category.otherwise("unknown")
