"""Column expressions shared by the jobs.

Everything here is built from ``pyspark.sql.functions`` so it stays on the JVM
and inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowest and highest valid star ratings.
MIN_STARS = 0.5
MAX_STARS = 5.0

# The placeholder genre string the catalog uses for a movie without genres.
UNLISTED = "(unlisted)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- ratings

def rating_known(c: str | Column = "rating") -> Column:
    """The rating is a finite number: neither null nor NaN nor infinite."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def rating_valid(c: str | Column = "rating") -> Column:
    """The rating is a number between 0.5 and 5.0 stars inclusive."""
    c = col(c)
    return F.coalesce(rating_known(c) & c.between(MIN_STARS, MAX_STARS), F.lit(False))


def rating_row_valid(rating: str = "rating", ts: str = "rated_at") -> Column:
    """A ratings row that counts as a real rating: valid stars and a known time."""
    return rating_valid(rating) & F.col(ts).isNotNull()


# ----------------------------------------------------------------- genres

def _trim_ws(x: Column) -> Column:
    return F.regexp_replace(x, r"^\s+|\s+$", "")


def genre_set(genres: str | Column = "genres") -> Column:
    """Distinct, trimmed, lower-cased genre names in first-seen order.

    Splits on '|', drops empty elements and keeps '(unlisted)' as a name. A
    null genres string gives the empty array.
    """
    parts = F.split(col(genres), "[|]")
    cleaned = F.transform(parts, lambda x: F.lower(_trim_ws(x)))
    kept = F.filter(cleaned, lambda x: x != "")
    return F.coalesce(F.array_distinct(kept), F.array().cast("array<string>"))


def genre_list(genres: str | Column = "genres") -> Column:
    """:func:`genre_set` without the '(unlisted)' placeholder."""
    return F.filter(genre_set(genres), lambda x: x != UNLISTED)


def genre_set_key(genres: str | Column = "genres") -> Column:
    """A canonical text key of the genre set: names sorted and joined by '|'.

    Movies with the same key have identical genre vectors, so similarity can
    be computed once per key instead of once per movie.
    """
    return F.array_join(F.array_sort(genre_set(genres)), "|")


def genre_text(genres: str | Column = "genres") -> Column:
    """The genres string lower-cased and trimmed, as searched by substring flags."""
    return F.lower(_trim_ws(col(genres)))


# Word tokens of a genres string: runs of two or more Unicode word characters.
TOKEN_PATTERN = r"(?U)\b\w\w+\b"


def genre_tokens(genres: str | Column = "genres") -> Column:
    """Lower-cased word tokens in order ('Sci-Fi|Drama' -> sci, fi, drama)."""
    return F.regexp_extract_all(F.lower(col(genres)), F.lit(TOKEN_PATTERN), 0)


def genre_terms(genres: str | Column = "genres") -> Column:
    """Unigram and adjacent-bigram terms of a genres string; bigrams cross pipes."""
    tokens = genre_tokens(genres)
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    bigrams = F.zip_with(F.slice(tokens, 1, n), F.slice(tokens, 2, n),
                         lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(tokens, bigrams)


# ----------------------------------------------------------------- titles

def base_title(title: str | Column = "title") -> Column:
    """Text before the first ' (' (the whole title if none; null stays null)."""
    return F.substring_index(col(title), " (", 1)


def clean_title(title: str | Column = "title") -> Column:
    """Trimmed title with every run of spaces collapsed to one."""
    return F.trim(F.regexp_replace(col(title), " {2,}", " "))


# A trailing '(YYYY)' or '(YYYY-YYYY)' on a trimmed title.
YEAR_PATTERN = r"\((\d{4})(?:-\d{4})?\)$"


def release_year(title: str | Column = "title") -> Column:
    """Year of a trailing '(YYYY)' or first year of '(YYYY-YYYY)', else null."""
    t = F.trim(col(title))
    year = F.regexp_extract(t, YEAR_PATTERN, 1)
    return F.when(year != "", year.cast("int"))


def match_normal(text: str | Column) -> Column:
    """Lower-case, turn each run of non-letter-non-digit characters into one space, trim."""
    lowered = F.lower(col(text))
    spaced = F.regexp_replace(lowered, r"[^\p{L}\p{N}]+", " ")
    return F.trim(spaced)


def word_sorted(normal: str | Column) -> Column:
    """Words of a normalised string sorted by code point, joined by single spaces."""
    words = F.filter(F.split(col(normal), " "), lambda w: w != "")
    return F.array_join(F.array_sort(words), " ")


def edit_similarity(a: str | Column, b: str | Column) -> Column:
    """1 - Levenshtein distance / longer length, in code points (1 for two empty strings)."""
    a, b = col(a), col(b)
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, F.lit(1.0)).otherwise(
        1.0 - F.levenshtein(a, b).cast("double") / longest)


def title_match_score(q_norm: Column, q_sorted: Column, t_norm: Column, t_sorted: Column) -> Column:
    """max(100 * sim(normalised), 95 * sim(word-sorted)) of a query and a title."""
    return F.greatest(F.lit(100.0) * edit_similarity(q_norm, t_norm),
                      F.lit(95.0) * edit_similarity(q_sorted, t_sorted))


# ------------------------------------------------------------------ times

_EPOCH_NTZ = "1970-01-01 00:00:00"
_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})( ([0-9]{2}):([0-9]{2}):([0-5][0-9])|T([0-9]{2}):([0-9]{2}):([0-5][0-9])Z)\z"

# The last whole Unix second that a timestamp in microseconds can hold.
LAST_SECOND = (2**63 - 1) // 10**6


def parse_utc_time(text: str | Column) -> Column:
    """A UTC time as a wall-clock timestamp_ntz, or null if not valid.

    Accepts Unix seconds (ASCII digits), 'YYYY-MM-DD HH:MM:SS' and
    'YYYY-MM-DDTHH:MM:SSZ'; impossible dates such as February 30 give null.
    Nothing depends on the session time zone.
    """
    t = col(text)
    digits = t.rlike(r"^[0-9]+\z") & (t.try_cast("long") <= LAST_SECOND)
    epoch = F.lit(_EPOCH_NTZ).cast("timestamp_ntz")
    seconds = F.when(digits, F.timestamp_add("SECOND", t.try_cast("long"), epoch))

    def part(i: int) -> Column:
        return F.regexp_extract(t, _DATETIME, i).try_cast("int")

    spaced = t.rlike(_DATETIME)
    hour = F.when(F.regexp_extract(t, _DATETIME, 5) != "", part(5)).otherwise(part(8))
    minute = F.when(F.regexp_extract(t, _DATETIME, 6) != "", part(6)).otherwise(part(9))
    second = F.when(F.regexp_extract(t, _DATETIME, 7) != "", part(7)).otherwise(part(10))
    stamp = F.when(spaced, F.try_make_timestamp_ntz(part(1), part(2), part(3), hour, minute,
                                                     second.cast("decimal(16,6)")))
    return F.coalesce(seconds, stamp)


# ------------------------------------------------------------- ranking

def rank_score(score: str | Column, digits: int = 9) -> Column:
    """Score rounded for ranking, so float noise in sums does not reorder ties."""
    return F.round(col(score), digits)


def display_score(score: str | Column, digits: int = 6) -> Column:
    """Score rounded half to even for display."""
    return F.bround(col(score), digits)


# ------------------------------------------------------- factorization

_TWO_POW_32 = float(2 ** 32)


def _unit_uniform(hex_digits: Column) -> Column:
    return (F.conv(hex_digits, 16, 10).cast("double") + 0.5) / F.lit(_TWO_POW_32)


def seeded_normal(seed: int, side: str, key: str | Column, index: int) -> Column:
    """A standard-normal draw fixed by (seed, side, key, index).

    The MD5 hex digest of 'seed:side:key:index' gives two 32-bit integers,
    mapped to uniforms u = (x + 0.5) / 2^32 and combined by Box-Muller:
    sqrt(-2 ln u1) * cos(2 pi u2). The draw does not depend on partitioning or
    row order, unlike ``randn``.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(side), col(key).cast("string"),
                       F.lit(str(index)))
    digest = F.md5(text)
    u1 = _unit_uniform(F.substring(digest, 1, 8))
    u2 = _unit_uniform(F.substring(digest, 9, 8))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def seeded_factors(seed: int, side: str, key: str | Column, k: int) -> Column:
    """Array of k seeded standard-normal factors for one user or item."""
    return F.array(*[seeded_normal(seed, side, key, j) for j in range(k)])


def dot(a: str | Column, b: str | Column, k: int) -> Column:
    """Dot product of two length-k arrays, unrolled so it stays in code generation."""
    a, b = col(a), col(b)
    total = a[0] * b[0]
    for j in range(1, k):
        total = total + a[j] * b[j]
    return total
