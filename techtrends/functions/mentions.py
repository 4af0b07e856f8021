"""Expressions over tweet text: keyword flags, retweet and location tests, tracked terms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, functions as F

from techtrends.schemas import MENTION_KEYWORDS, QUALIFYING_FLAGS, TRACKED_TERMS


def keyword_flag(text: Column, keyword: str) -> Column:
    """1 when ``keyword`` occurs with one ASCII space on each side, else 0.

    The match is literal and case-sensitive, so ``c++`` needs no escaping and a
    keyword that starts or ends the text, or touches punctuation, scores 0.
    """
    return F.when(text.contains(f" {keyword} "), F.lit(1)).otherwise(F.lit(0)).cast("int")


def keyword_flags(text: Column, keywords=MENTION_KEYWORDS) -> list[Column]:
    """One INT 0/1 column per (name, keyword), named ``name``."""
    return [keyword_flag(text, kw).alias(name) for name, kw in keywords]


def any_flag(flags=QUALIFYING_FLAGS) -> Column:
    """True when at least one of the named flag columns is set."""
    return reduce(lambda a, b: a | b, [F.col(f) > 0 for f in flags])


def not_retweet(text: Column) -> Column:
    """Text present and not starting with the case-sensitive retweet prefix ``RT @``."""
    return text.isNotNull() & ~text.startswith("RT @")


def geolocated(country: Column) -> Column:
    """A place country that is neither null nor the literal text ``None``."""
    return country.isNotNull() & (country != F.lit("None"))


def mentions_tracked_term(text: Column, terms=TRACKED_TERMS) -> Column:
    """True when a token of the lower-cased text equals a tracked term.

    Tokens are maximal runs of ``a-z``, ``0-9``, ``+`` and ``#`` after mapping
    A-Z to a-z, so ``Python,`` matches ``python`` but ``#python`` does not.
    """
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = F.split(lowered, r"[^a-z0-9+#]+")
    return text.isNotNull() & F.arrays_overlap(tokens, F.array(*[F.lit(t) for t in terms]))
