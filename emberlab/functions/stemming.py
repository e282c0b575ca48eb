"""Porter stemmer, following M. F. Porter, "An algorithm for suffix stripping" (1980), without later amendments."""

from __future__ import annotations

from pyspark.sql import Column

from emberlab.functions.batches import elementwise_udf
from emberlab.functions.expressions import ColumnLike


def _rules(spec: str) -> list[tuple[str, str]]:
    """Parse whitespace-separated `suffix>replacement` rules and sort them longest suffix first."""
    pairs = (rule.partition(">")[::2] for rule in spec.split())
    return sorted(pairs, key=lambda pair: -len(pair[0]))


# Suffix rules for steps 1a, 2, 3 and 4 of the paper.
_PLURAL_RULES = _rules("sses>ss ies>i ss>ss s")
_DOUBLE_SUFFIX_RULES = _rules(
    "ational>ate tional>tion enci>ence anci>ance izer>ize abli>able alli>al entli>ent eli>e ousli>ous "
    "ization>ize ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al iviti>ive biliti>ble"
)
_DERIVATIONAL_RULES = _rules("icate>ic ative alize>al iciti>ic ical>ic ful ness")
_FINAL_SUFFIX_RULES = _rules(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize"
)


def stem(word: ColumnLike) -> Column:
    """Return the stem of a lowercase word. Apply it to distinct words rather than to every occurrence."""
    return elementwise_udf(porter_stem, "string")(word)


def porter_stem(word: str) -> str:
    word = _strip_participle(_replace_suffix(word, _PLURAL_RULES, 0))
    if word.endswith("y") and "v" in _shape(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(
        _replace_suffix(word, _DOUBLE_SUFFIX_RULES, 1), _DERIVATIONAL_RULES, 1
    )
    if not word.endswith("ion") or word.endswith(("sion", "tion")):
        word = _replace_suffix(word, _FINAL_SUFFIX_RULES, 2)
    if word.endswith("e") and _measure(word[:-1]) >= 1 and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _shape(word: str) -> str:
    """Return the consonant-vowel pattern: 'v' for each vowel, 'c' otherwise. A 'y' after a consonant is a vowel."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _shape(word).count("vc")


def _is_short(word: str) -> bool:
    return (
        _measure(word) == 1 and _shape(word).endswith("cvc") and word[-1] not in "wxy"
    )


def _replace_suffix(word: str, rules: list[tuple[str, str]], min_measure: int) -> str:
    for suffix, replacement in rules:
        if word.endswith(suffix):
            base = word.removesuffix(suffix)
            return base + replacement if _measure(base) >= min_measure else word
    return word


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    base = word[:-2] if word.endswith("ed") else word.removesuffix("ing")
    if base == word or "v" not in _shape(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base.endswith(base[-1] * 2) and _shape(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if _is_short(base) else base
