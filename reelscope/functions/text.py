r"""Extract hashtags, terms and tokens from titles and comments.

Java's ``\w`` and ``\s`` match only ASCII, and its Unicode ``\w`` includes combining marks, so
the character classes are defined explicitly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    when,
)

NO_TAG = "no_tag"

_WORD_CHARS = r"\p{L}\p{N}_"
_WHITESPACE_CHARS = r"\p{IsWhite_Space}"
_HASHTAG_PATTERN = rf"#([{_WORD_CHARS}]+)"

_COMMENT_TOKEN_PATTERN = r"""(?x)
    (?: \p{Punct}++ (?= (?U:\S) \p{Punct}*+ (?U:\S) ) )?+  # leading marks, if a core follows
    (   (?!\p{Punct}) (?U:\S\S+) (?<!\p{Punct})            # a core of two or more characters
    |   (?U:\S\S+)                                         # or else the whole piece
    )   \p{Punct}*
"""


def text_array(texts: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal that keeps its type even when empty."""
    return lit(list(texts)).cast("array<string>")


def hashtags(title: Column | str) -> Column:
    """Extract the word characters directly after each ``#``, preserving order, case and duplicates."""
    return regexp_extract_all(title, lit(_HASHTAG_PATTERN), 1)


def title_tags(title: Column | str) -> Column:
    """Return a title's hashtags, falling back to ``no_tag`` so their absence is also a feature."""
    return when(~rlike(title, lit(_HASHTAG_PATTERN)), lit([NO_TAG])).otherwise(
        hashtags(title)
    )


def tag_count(title: Column | str) -> Column:
    """Return the number of ``title_tags``, which is at least 1."""
    return array_size(title_tags(title))


def _normalize_text(text: Column | str) -> Column:
    return lower(
        regexp_replace(
            text, rf"#[{_WORD_CHARS}]*|[^{_WORD_CHARS}{_WHITESPACE_CHARS}]", ""
        )
    )


def clean_title(title: Column | str) -> Column:
    """Lowercase a title, remove hashtags and symbols, and trim surrounding whitespace."""
    trim_pattern = (
        rf"\A{_WHITESPACE_CHARS}++|(?<!{_WHITESPACE_CHARS}){_WHITESPACE_CHARS}++\z"
    )
    return regexp_replace(_normalize_text(title), trim_pattern, "")


def terms(text: Column | str) -> Column:
    """Extract runs of two or more word characters from normalized text, including stop words."""
    return regexp_extract_all(_normalize_text(text), lit(rf"[{_WORD_CHARS}]{{2,}}"), 0)


def keyword_terms(text: Column | str) -> Column:
    """Split normalized text on whitespace, keeping tokens of two or more characters.

    Equivalent to ``terms``, except that a combining mark produced by lowercasing (e.g. from
    ``İ``) does not split a word.
    """
    return regexp_extract_all(
        _normalize_text(text), lit(rf"[^{_WHITESPACE_CHARS}]{{2,}}"), 0
    )


def comment_tokens(comment: Column | str) -> Column:
    """Split a comment on whitespace, keeping tokens of two or more characters.

    Leading and trailing ASCII punctuation is stripped unless fewer than two characters would
    remain, so ``good!`` becomes ``good`` while ``:)`` is preserved.
    """
    return regexp_extract_all(comment, lit(_COMMENT_TOKEN_PATTERN), 1)


def is_capitals(token: Column | str) -> Column:
    """Check whether a token has at least one uppercase letter and no lowercase letters."""
    return rlike(token, lit(r"\A(?=\P{Ll}*+\z)\P{Lu}*+\p{Lu}"))


def count_char(text: Column | str, char: str) -> Column:
    """Count the occurrences of an ASCII character in ``text``."""
    return octet_length(text) - octet_length(replace(text, lit(char)))
