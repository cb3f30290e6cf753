"""Scalar column expressions: id parsing, label codes, buckets, arg-max, hashing.

All of them compose built-in functions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The catalog's missing-value marker: a backslash followed by N.
NULL_SENTINEL = "\\N"
# One to 18 ASCII digits with optional ASCII spaces around them.
ID_TEXT_PATTERN = r"^ *[0-9]{1,18} *\z"

AGE_CLASSES = 10
GENDER_CLASSES = 2
JOINT_CLASSES = 20


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_text_state(c) -> Column:
    """'null' for a null or the sentinel, 'ok' for an integer text, else 'malformed'."""
    c = col(c)
    return (
        F.when(c.isNull() | (c == F.lit(NULL_SENTINEL)), F.lit("null"))
        .when(c.rlike(ID_TEXT_PATTERN), F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )


def parse_id_text(c) -> Column:
    """Integer value of an id text; null for the sentinel and for malformed text."""
    c = col(c)
    return F.when(c.rlike(ID_TEXT_PATTERN), F.trim(c).cast("long"))


def token_text(c, spaces_to_underscore: bool = False) -> Column:
    """An id or raw text as a token: 'un' for null or the sentinel."""
    c = col(c).cast("string")
    if spaces_to_underscore:
        c = F.regexp_replace(c, " ", "_")
    return F.when(c.isNull() | (c == F.lit(NULL_SENTINEL)), F.lit("un")).otherwise(c)


def valid_label(age="age", gender="gender") -> Column:
    a, g = col(age), col(gender)
    return F.coalesce(a.between(1, AGE_CLASSES) & g.between(1, GENDER_CLASSES), F.lit(False))


def joint_label(age="age", gender="gender") -> Column:
    """y = (gender - 1) * 10 + age - 1, in 0..19."""
    return ((col(gender) - 1) * AGE_CLASSES + col(age) - 1).cast("int")


def checked_joint_label(age="age", gender="gender") -> Column:
    """The joint class; raises for a pair outside the label domain."""
    return F.when(valid_label(age, gender), joint_label(age, gender)).otherwise(
        F.raise_error(F.concat(F.lit("label outside domain: age="), col(age).cast("string"),
                               F.lit(" gender="), col(gender).cast("string")))
    ).cast("int")


def age_of(y="y") -> Column:
    return (col(y) % AGE_CLASSES + 1).cast("int")


def gender_of(y="y") -> Column:
    return (F.floor(col(y) / AGE_CLASSES) + 1).cast("int")


def one_hot(index_1based, n: int) -> Column:
    """Indicator array of length n with 1 at the 1-based position."""
    idx = col(index_1based)
    return F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: (i == idx).cast("int"))


def click_bucket(c="click_times") -> Column:
    """1->1, 2->2, 3-5->3, 6-9->4, 10-18->5, anything else (0, negatives, >18, null)->6."""
    c = col(c)
    return (
        F.when(c == 1, 1)
        .when(c == 2, 2)
        .when(c.between(3, 5), 3)
        .when(c.between(6, 9), 4)
        .when(c.between(10, 18), 5)
        .otherwise(6)
        .cast("int")
    )


def argmax_1based(arr) -> Column:
    """1-based position of the largest element, the lower position winning ties."""
    a = col(arr)
    return F.array_position(a, F.array_max(a)).cast("int")


def hash_bits(*parts) -> Column:
    """32 bits of MD5 over ``parts`` joined by ':' as a non-negative long.

    The recipe depends only on the values, never on partitioning or row order,
    so sampled positions and permutations repeat exactly across runs.
    """
    s = F.concat_ws(":", *[p.cast("string") for p in _as_cols(parts)])
    return F.conv(F.substring(F.md5(s), 1, 8), 16, 10).cast("long")


def _as_cols(parts):
    out = []
    for p in parts:
        if isinstance(p, Column):
            out.append(p)
        elif isinstance(p, (int, float)):
            out.append(F.lit(p))
        else:
            out.append(F.col(p))
    return out


def hash_uniform(*parts) -> Column:
    """Uniform double strictly inside (0, 1) from :func:`hash_bits`."""
    return (hash_bits(*parts).cast("double") + 0.5) / 4294967296.0


def elementwise_sum(arrays, n: int) -> Column:
    """Element-wise sum of several equally long numeric arrays."""
    idx = F.sequence(F.lit(1), F.lit(n))
    return F.transform(idx, lambda i: sum((F.element_at(a, i) for a in arrays[1:]), F.element_at(arrays[0], i)))
