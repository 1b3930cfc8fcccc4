"""Keyword matching on descriptions.

A keyword is a single untrimmed phrase. ``%`` matches any string and ``_`` matches any single
character, including line breaks. All other characters are literal. A match belongs to up to three
tiers: prefix, suffix and substring. Callers must lowercase both the keyword and the text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    replace,
    split,
    translate,
    when,
)

from flawdex.functions.columns import ColumnOrName

AT_START, AT_END, ANYWHERE = 0, 1, 2

_WILDCARD_PATTERN = "[%_]"
_REGEX_METACHAR_PATTERN = r"[\\.\[\]{}()*+?^$|]"


class KeywordMatcher:
    """Match predicates for a lowercase keyword, which may be a literal or vary by row.

    ``stretches`` is the keyword's `wildcard_regex_body`. When it is null, the phrase is matched
    literally.
    """

    def __init__(self, phrase: Column, stretches: Column):
        self._phrase = phrase
        self._stretches = stretches

    def occurs_in(self, text: Column) -> Column:
        """Check whether the text contains the keyword."""
        return self._test(text, text.contains(self._phrase), self.pattern())

    def starts(self, text: Column) -> Column:
        """Check whether the text starts with the keyword."""
        return self._test(text, text.startswith(self._phrase), self.pattern(before=""))

    def ends(self, text: Column) -> Column:
        """Check whether the text ends with the keyword."""
        return self._test(text, text.endswith(self._phrase), self.pattern(after=r"\z"))

    def tiers(self, text: Column) -> Column:
        """Return the match tiers, best first, for text known to contain the keyword.

        A null keyword means the search has no keyword filter and yields only the first tier.
        """
        is_suffix = self.ends(text)

        def build_tiers(*leading: int) -> Column:
            with_suffix = [*leading, AT_END, ANYWHERE]
            without_suffix = [*leading, ANYWHERE]
            return when(is_suffix, lit(with_suffix)).otherwise(lit(without_suffix))

        return (
            when(self._phrase.isNull(), lit([AT_START]))
            .when(self.starts(text), build_tiers(AT_START))
            .otherwise(build_tiers())
        )

    def pattern(self, before: str = ".*?", after: str = "") -> Column:
        """Build the keyword's regex, or return null if it has no wildcards."""
        return concat(lit(rf"(?s)\A(?>{before}"), self._stretches, lit(f"{after})"))

    def _test(self, text: Column, plain_match: Column, pattern: Column) -> Column:
        return when(self._stretches.isNull(), plain_match).otherwise(
            regexp_like(text, pattern)
        )


def wildcard_regex_body(phrase: Column) -> Column:
    """Convert a keyword to a regex body, or return null if it has no wildcards.

    Each ``%``-delimited segment becomes an atomic group. Unlike ``LIKE``, this never backtracks
    into earlier segments, so no keyword can stall a task on a long description.
    """
    regex = translate(
        regexp_replace(phrase, _REGEX_METACHAR_PATTERN, r"\\$0"), "_", "."
    )
    return when(
        phrase.rlike(_WILDCARD_PATTERN), replace(regex, lit("%"), lit(")(?>.*?"))
    )


def literal_parts(phrase: Column) -> Column:
    """Split a keyword on wildcards into the literal substrings that every match must contain."""
    return array_remove(split(phrase, _WILDCARD_PATTERN), "")


def terms(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase ASCII alphanumeric terms, preserving order."""
    normalised = lower(regexp_replace(text, r"[^\p{Alnum} ]+", " "))
    return array_remove(split(normalised, " "), "")
