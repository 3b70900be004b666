"""Column expressions for whitespace handling, tokenization and missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel for a missing field value, returned by the language model and stored when extraction fails.
NONE = "None"
WORD_BUCKETS = 1 << 18

# Any character except Unicode whitespace and the separators U+001C to U+001F. Spark's built-in trim
# only removes the space character.
_NON_WHITESPACE = r"[^\p{IsWhite_Space}\x1c-\x1f]"
_WORD_CHARACTERS = r"\p{L}\p{Nd}"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    return F.regexp_extract(text, f"(?s){_NON_WHITESPACE}(?:.*{_NON_WHITESPACE})?", 0)


def is_blank(text: Column) -> Column:
    """True if the text is null, empty or whitespace-only."""
    return text.isNull() | ~text.rlike(_NON_WHITESPACE)


def has_embedded_object(text: Column) -> Column:
    """True if the text contains U+FFFC, the placeholder for an embedded object such as an image."""
    return text.contains("\N{OBJECT REPLACEMENT CHARACTER}")


def is_non_empty(value: Column) -> Column:
    """True unless the value is null or the empty string."""
    return value.isNotNull() & (value != "")


def null_if_empty(value: Column) -> Column:
    """Convert empty strings to null so that counts skip them."""
    return F.when(value != "", value)


def is_known(field: Column) -> Column:
    """True if an extracted field is not null, empty or the exact string ``None``."""
    return is_non_empty(field) & (field != NONE)


def folded(text: Column) -> Column:
    """Lowercase the text and trim spaces so that free-text answers can be compared."""
    return F.trim(F.lower(text))


def normalize_answer(field: Column) -> Column:
    """Lowercase and trim a free-text answer. Return null if the result is empty or ``none``."""
    normalized = folded(field)
    return F.when(~normalized.isin("", NONE.lower()), normalized)


def extract_place_name(location: Column) -> Column:
    """Return the place name before the first comma, dropping any regions appended by the model."""
    return F.substring_index(location, ",", 1)


def letter_runs(text: Column) -> Column:
    """Tokenize the lowercased text into ``[a-z]+`` matches, as the supplied classifiers expect."""
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), 0)


def words(text: Column) -> Column:
    """Tokenize the lowercased text into sequences of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[{_WORD_CHARACTERS}]+"), 0)


def word_bucket(word: Column) -> Column:
    """Return the hash bucket index of a word."""
    return F.pmod(F.hash(word), WORD_BUCKETS)


def hash_words(tokens: Column) -> Column:
    """Hash each token to a string bucket id. Feature hashing gives fixed-size models with no out-of-vocabulary words."""
    return F.transform(tokens, lambda word: word_bucket(word).cast("string"))


def hashed_words(text: Column) -> Column:
    return hash_words(words(text))


def extract_hashtags(text: Column) -> Column:
    """Return the distinct lowercased hashtags, without the ``#``."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(f"#([{_WORD_CHARACTERS}_]+)"), 1)
    )


def digest(text: Column) -> Column:
    """Return a 32-byte SHA-256 digest, used instead of the full text in join keys and streaming state."""
    return F.unhex(F.sha2(text, 256))
