"""Text cleaning, tokenization and n-gram expressions that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    zip_with,
)

from tabulark.functions.coding import lookup_text
from tabulark.functions.columns import ColumnOrName, any_of, column
from tabulark.functions.parsing import is_alphabetic

# Case-sensitive replacements, applied in order, that expand negative contractions to "not".
NEGATION_REWRITES = (("won't", "would not"), ("can't", "can not"), ("n't", " not"))

# Sentiment-neutral words: common function words, then fillers, weekdays and modals that are
# frequent in film reviews. "not" is deliberately excluded.
STOP_WORDS = tuple("""
    a an and are as at be but by can did do for had has have i in is it my of on s so that the
    this to was we were with
    mario la blah saturday monday sunday morning evening friday would shall could might
    """.split())


def expand_contractions(
    text: ColumnOrName, rewrites: Iterable[Sequence[str]] = NEGATION_REWRITES
) -> Column:
    """Expand contractions by applying literal ``(old, new)`` replacements in order."""
    text = column(text)
    for old, new in rewrites:
        text = replace(text, lit(old), lit(new))
    return text


def strip_symbols(text: ColumnOrName) -> Column:
    """Replace each run of characters other than Unicode letters, numbers and ``_`` with a space."""
    return regexp_replace(column(text), r"[^\p{L}\p{N}_]+", " ")


def strip_urls(text: ColumnOrName) -> Column:
    """Remove URLs, matched as ``http`` followed by non-whitespace characters."""
    return regexp_replace(column(text), r"http\S+", "")


def words(text: ColumnOrName) -> Column:
    """Split text on spaces, dropping empty tokens."""
    return array_remove(split(column(text), " "), "")


def content_words(
    tokens: ColumnOrName, stop_words: Iterable[str] = STOP_WORDS
) -> Column:
    """Remove stop words and non-alphabetic tokens, preserving order and duplicates."""
    return F.filter(
        column(tokens), lambda word: ~word.isin(*stop_words) & is_alphabetic(word)
    )


def clean_words(
    text: ColumnOrName,
    stop_words: Iterable[str] = STOP_WORDS,
    rewrites: Iterable[Sequence[str]] = NEGATION_REWRITES,
    urls_first: bool = False,
) -> Column:
    """Tokenize text into lowercase content words, expanding negations. Null is treated as empty.

    By default symbols are stripped before URLs, so a URL's host and path remain as tokens. Set
    ``urls_first`` to remove the entire URL.
    """
    text = expand_contractions(coalesce(column(text), lit("")), rewrites)
    text = (
        strip_symbols(strip_urls(text))
        if urls_first
        else strip_urls(strip_symbols(text))
    )
    return content_words(split(lower(text), " "), stop_words)


def long_words(tokens: ColumnOrName) -> Column:
    """Keep tokens with at least two characters."""
    return F.filter(column(tokens), lambda word: length(word) > 1)


def lemmas(tokens: ColumnOrName, lexicon: Mapping[str, str]) -> Column:
    """Lemmatize each token with a single lexicon lookup, leaving unknown tokens unchanged."""
    return transform(
        column(tokens), lambda word: coalesce(lookup_text(word, lexicon), word)
    )


def ngrams(tokens: ColumnOrName, n: int) -> Column:
    """Return all n-grams of length ``n`` as space-separated strings."""
    tokens = column(tokens)
    count = greatest(size(tokens) - (n - 1), lit(0))
    grams = F.slice(tokens, 1, count)
    for start in range(2, n + 1):
        next_tokens = F.slice(tokens, start, count)
        grams = zip_with(
            grams, next_tokens, lambda prefix, word: concat_ws(" ", prefix, word)
        )
    return grams


def ngram_range(tokens: ColumnOrName, lengths: Iterable[int]) -> Column:
    """Return the n-grams of all given lengths in a single array."""
    return concat(*[ngrams(tokens, n) for n in lengths])


def contains_any(text: ColumnOrName, phrases: Iterable[str]) -> Column:
    """Return true if the text contains any of the phrases as a literal substring."""
    return any_of(column(text).contains(phrase) for phrase in phrases)
