"""Tokenizers and word rules, as column expressions.

Two tokenizers exist on purpose and must not be merged:

* the *space* tokenizer (product reports) lower-cases and splits at every
  single U+0020 space.  Pieces keep their punctuation (``great`` and
  ``great!`` differ) and empty pieces between two spaces survive;
* the *punctuation* tokenizer (rating word counts) lower-cases and splits at
  space and ``. , ? ! ; : ( ) [ ] { }`` and the apostrophe, dropping empty
  pieces.  Hyphens, digits, double quotes, ``&``, ``#``, ``<`` and ``/`` stay
  inside words, so ``<br`` and ``&#34`` are words.

Everything is built from Spark's native string and higher-order array
functions, so tokenizing runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The header's body column name: a header line that slips into the counts
# would otherwise contribute this token, so the rating word count drops it.
HEADER_BODY_TOKEN = "review_body"

# Characters the punctuation tokenizer splits at (besides nothing else).
PUNCTUATION_SPLIT_PATTERN = r"[ .,?!;:()\[\]{}']"


def empty_words() -> Column:
    """An empty array of strings."""
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize_on_space(c: Column | str) -> Column:
    """Lower-case and split at every single space; keeps punctuation and empty pieces.

    NULL text gives a NULL array.
    """
    return F.split(F.lower(_col(c)), " ", -1)


def split_on_space_keep_case(c: Column | str) -> Column:
    """Split at every single space with no lower-casing or trimming."""
    return F.split(_col(c), " ", -1)


def tokenize_on_punctuation(c: Column | str) -> Column:
    """Lower-case, split at space and ``.,?!;:()[]{}'``, and drop empty pieces.

    NULL text gives a NULL array; empty text gives an empty array.
    """
    pieces = F.split(F.lower(_col(c)), PUNCTUATION_SPLIT_PATTERN, -1)
    return F.filter(pieces, lambda w: w != "")


def rating_words(body: Column | str) -> Column:
    """Body words as the rating word count sees them, before stop-word removal.

    Punctuation tokenizer, minus the header's body column name.
    """
    return F.filter(tokenize_on_punctuation(body), lambda w: w != HEADER_BODY_TOKEN)


def long_words(headline: Column | str, body: Column | str, min_length: int = 5) -> Column:
    """Space-tokenized headline then body pieces of at least ``min_length`` characters."""
    pieces = F.concat(
        F.coalesce(tokenize_on_space(headline), empty_words()),
        F.coalesce(tokenize_on_space(body), empty_words()),
    )
    return F.filter(pieces, lambda w: F.length(w) >= min_length)


def rating_word_key(star_rating: Column | str, word: Column | str) -> Column:
    """Pack a rating and a word into one key, e.g. ``5great``."""
    return F.concat(_col(star_rating).cast("string"), _col(word))


def key_rating(key: Column | str) -> Column:
    """The rating character of a packed key (its first character)."""
    return F.substring(_col(key), 1, 1)


def key_word(key: Column | str) -> Column:
    """The word part of a packed key (everything after the first character)."""
    return F.substr(_col(key), F.lit(2))
