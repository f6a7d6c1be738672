"""Text expressions: lengths, trimming and word tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anything that is not an ASCII letter, digit or underscore separates tokens.
NON_WORD = "[^A-Za-z0-9_]+"


def tokens(text: Column) -> Column:
    """Lower-case word tokens of ``text``: split at every non-word character, empty pieces dropped.

    Same result as Spark ML's ``RegexTokenizer`` with pattern ``\\W``, as a plain column expression
    for places that need one. The array filter runs interpreted, so the jobs themselves tokenise with
    ``operators.features.tokenize``, which is faster.
    """
    return F.filter(F.split(F.lower(text), NON_WORD, -1), lambda t: F.length(t) > 0)


def without_words(token_list: Column, words: Sequence[str]) -> Column:
    """Drop every token equal to one of ``words``; order and repeats of the rest are kept.

    Each token is compared with every word, so for long lists prefer
    ``operators.features.remove_stop_words`` (a hash-set lookup).
    """
    if not words:
        return token_list
    stop = F.array(*[F.lit(w) for w in sorted(set(words))])
    return F.filter(token_list, lambda t: ~F.array_contains(stop, t))


def trimmed(text: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; newlines and form feeds stay."""
    return F.trim(text)


def longer_than(text: Column, n: int) -> Column:
    """Text present and strictly longer than ``n`` characters, untrimmed."""
    return text.isNotNull() & (F.length(text) > F.lit(n))
