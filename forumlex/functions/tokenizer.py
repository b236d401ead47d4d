"""Tokenization of free text for word counting."""

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches from "http", even inside a word, up to the next whitespace.
LINK_PATTERN = r"http\S+"

# Built-in stop words: common English words and artifacts of links and deleted comments.
STOP_WORDS = frozenset("""
    a about also an and are as at be because been but by can deleted did does for from had has
    have he how http https i if in is it just like more most of on or other really removed she
    some still that the their these they this those to was we well were what when where why will
    with you your
    """.split())


def extract_words(text: Column | str, min_length: int = 1) -> Column:
    """Lowercase the text, strip links and extract sequences of at least ``min_length`` letters a-z."""
    return F.regexp_extract_all(
        _lower_without_links(text), F.lit(f"[a-z]{{{min_length},}}"), 0
    )


@dataclass(frozen=True)
class Tokenizer:
    """Extracts words of at least ``min_length`` letters, excluding stop words.

    Digits, accented letters, apostrophes and underscores all act as delimiters.
    """

    min_length: int = 5
    stop_words: frozenset[str] = STOP_WORDS

    def __post_init__(self) -> None:
        if self.min_length < 1:
            raise ValueError(f"min_length must be at least 1, not {self.min_length}")

    def also_stopping(self, words: Iterable[str]) -> "Tokenizer":
        """Return a copy of this tokenizer with additional stop words."""
        return replace(self, stop_words=self.stop_words | frozenset(words))

    def tokens(self, text: Column | str) -> Column:
        """Return the tokens in order, including duplicates, or null for null input."""
        return self.without_stop_words(extract_words(text, self.min_length))

    def has_token(self, text: Column | str) -> Column:
        """Check for any token, stopping at the first match without building an array."""
        stop_pattern = "|".join(self._effective_stop_words)
        token_start = (
            f"(?<![a-z])(?=[a-z]{{{self.min_length}}})(?!(?:{stop_pattern})(?![a-z]))"
        )
        return _lower_without_links(text).rlike(token_start)

    def without_stop_words(self, words: Column) -> Column:
        """Remove stop words from an array of words that already meet ``min_length``."""
        stop_words = self._effective_stop_words
        return (
            F.filter(words, lambda word: ~word.isin(stop_words))
            if stop_words
            else words
        )

    @property
    def _effective_stop_words(self) -> list[str]:
        """The stop words that match the token pattern, in sorted order."""
        return sorted(
            filter(
                re.compile(f"[a-z]{{{self.min_length},}}").fullmatch, self.stop_words
            )
        )


DEFAULT_TOKENIZER = Tokenizer()


def _lower_without_links(text: Column | str) -> Column:
    return F.regexp_replace(F.lower(text), LINK_PATTERN, " ")
