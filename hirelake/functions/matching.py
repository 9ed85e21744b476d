"""Whole-word matching for many labels at once.

One regex per label would scan each text once per label. Instead, a combined regex extracts the relevant
terms in a single pass, and the labels are derived from those matches.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    coalesce,
    concat,
    flatten,
    from_json,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    transform,
    try_element_at,
    when,
)

from hirelake.vocabulary import Labels

# (?U) makes \s match Unicode whitespace; (?d) makes line feed the only line terminator for the dot.
_FLAGS = "(?Ud)"
_BEFORE_WORD = r"[^\p{L}\p{N}_]"
_END_OF_WORD = r"(?![\p{L}\p{N}_])"


def match_all_labels(text: Column, terms: Labels) -> Column:
    """Return the sorted, distinct labels with a matching term in ``text``, which must already be lowercase.

    A term is a word or phrase; its spaces match any whitespace. A trailing ``*`` makes it a prefix match.
    """
    labels_by_phrase: dict[str, set[str]] = defaultdict(set)
    label_arrays = [array().cast("array<string>")]
    for label, label_terms in terms.items():
        for term in label_terms:
            phrase = " ".join(term.removesuffix("*").lower().split())
            if not phrase:
                raise ValueError(f"{label!r} has an empty term")
            if term.endswith("*"):
                label_arrays.append(
                    when(_matches_at_word_start(text, phrase), lit([label])).otherwise(
                        array()
                    )
                )
            else:
                labels_by_phrase[phrase].add(label)
    if labels_by_phrase:
        label_arrays.append(_phrase_labels(text, labels_by_phrase))
    return sort_array(array_distinct(concat(*label_arrays)))


def match_first_label(text: Column, rules: Labels, default: str) -> Column:
    """Return the first label in ``rules`` with a whole-word regex match, or ``default`` if none matches."""
    patterns = {label: "|".join(regexes) for label, regexes in rules.items() if regexes}
    if not patterns:
        return lit(default)

    def rank_match(match: Column) -> Column:
        conditions = [
            match.rlike(rf"{_FLAGS}\A(?:{pattern})\z") for pattern in patterns.values()
        ]
        return array_position(array(*conditions, lit(True)), True).cast("int")

    best_rank = array_min(
        transform(_find_word_matches(text, "|".join(patterns.values())), rank_match)
    )
    return coalesce(try_element_at(lit(list(patterns)), best_rank), lit(default))


def _find_word_matches(text: Column, pattern: str) -> Column:
    """Return all whole-word matches, using a lookahead so that they can overlap."""
    word_pattern = f"{_FLAGS}{_BEFORE_WORD}(?=({pattern}){_END_OF_WORD})"
    return regexp_extract_all(concat(lit(" "), text), lit(word_pattern), 1)


def _matches_at_word_start(text: Column, phrase: str) -> Column:
    prefilter = text.contains(max(phrase.split(), key=len))
    return prefilter & concat(lit(" "), text).rlike(
        _FLAGS + _BEFORE_WORD + _escape_phrase(phrase)
    )


def _phrase_labels(text: Column, phrases: dict[str, set[str]]) -> Column:
    """Look up labels for matched phrases. Only the longest matches at each word, so it inherits its prefixes' labels."""
    labels = {}
    for phrase in phrases:
        word_ends = (boundary.start() for boundary in re.finditer(r"(?!\w)", phrase))
        labels[phrase] = sorted(
            {label for end in word_ends for label in phrases.get(phrase[:end], ())}
        )
    lookup = from_json(lit(json.dumps(labels)), "map<string, array<string>>")
    matches = _find_word_matches(text, _build_phrase_pattern(phrases))
    return flatten(
        transform(matches, lambda match: lookup[regexp_replace(match, r"(?U)\s+", " ")])
    )


def _build_phrase_pattern(phrases: Iterable[str]) -> str:
    """Build a longest-first alternation, grouped by first character so that most non-matches fail immediately."""
    sorted_phrases = sorted(
        phrases, key=lambda phrase: (phrase[0], -len(phrase), phrase)
    )
    return "|".join(
        f"{_escape_phrase(first_char)}(?:{'|'.join(_escape_phrase(phrase[1:]) for phrase in group)})"
        for first_char, group in groupby(sorted_phrases, key=lambda phrase: phrase[0])
    )


def _escape_phrase(phrase: str) -> str:
    return r"\s+".join(re.escape(word) for word in phrase.split(" "))
