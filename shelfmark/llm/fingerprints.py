"""Short fingerprints of documents whose likeness estimates how many word shingles two texts share.

One-permutation MinHash: each shingle of five words is hashed once; the leading bits choose
one of 256 bins, and a bin keeps its smallest hash.  An empty bin takes the value of another
bin, tried in an order of its own, so that equal bins of two texts fill alike.  Of each value
only the low four bits are stored; as one in sixteen unequal values agrees in them, the
likeness corrects for that.

All of it is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 256
VALUE_BITS = 52
SHINGLE_WORDS = 5
#: Other bins that an empty bin tries one by one; after them it ranks all filled bins and takes the first.
TRIES = 16
_EMPTY = (1 << VALUE_BITS) - 1


def _shingles(hashes: Column) -> Column:
    """A hash for every five words in a row; fewer words make one shingle."""
    following = lambda i: [F.get(hashes, i + n) for n in range(1, SHINGLE_WORDS)]
    return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - SHINGLE_WORDS + 1, F.lit(1))), lambda x, i: F.xxhash64(x, *following(i)))


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """`docs` with the packed fingerprint of a text column: 16 integers of 16 values each.

    Words are set apart by white space.  A null text counts as empty, and all empty texts have
    the same fingerprint.
    """
    bin_of = lambda x: F.shiftright(x, VALUE_BITS)
    filled = lambda x: F.when(x.bitwiseAND(F.lit(_EMPTY)) != _EMPTY, x)
    words = F.split(F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\x0b\f\r")), "[ \\t-\\r]+")
    # The largest value of every bin is added, so that each bin has a first value after sorting.
    largest = F.transform(F.sequence(F.lit(1), F.lit(BINS)), lambda b: F.shiftleft(b.cast("long"), VALUE_BITS) - 1)
    other = lambda b, n: (b * 167 + n * (b * 58 + 1) + 91).bitwiseAND(F.lit(BINS - 1)).cast("int")
    # For one bin, `other` gives each bin a number of its own, so it ranks them too.
    first = lambda bins, b: F.array_min(F.transform(bins, lambda x, n: F.when(filled(x).isNotNull(), F.shiftleft(other(b, n).cast("long"), VALUE_BITS).bitwiseOR(x.bitwiseAND(F.lit(_EMPTY))))))
    packed = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda all_, x: F.shiftleft(all_, 4).bitwiseOR(x.bitwiseAND(F.lit(15))))
    a, b, c = "_words", "_sorted", "_bins"
    return (
        docs.withColumn(a, F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn(a, F.transform(_shingles(F.col(a)), lambda h: F.shiftrightunsigned(h, 64 - 8 - VALUE_BITS)))
        .withColumn(b, F.sort_array(F.concat(F.col(a), largest)))
        .withColumn(c, F.filter(F.col(b), lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(F.col(b), i - 1)))))
        .withColumn(a, F.transform(F.col(c), lambda x, i: F.coalesce(filled(x), *(filled(F.get(F.col(c), other(i, n))) for n in range(1, TRIES + 1)), first(F.col(c), i), F.lit(_EMPTY))))
        .withColumn(name, F.array(*(packed(F.slice(F.col(a), k + 1, 16)) for k in range(0, BINS, 16))))
        .drop(a, b, c)
    )


def likeness(one: Column, other: Column) -> Column:
    """The share of shingles that two texts have in common, estimated from their fingerprints."""
    differs = lambda x: x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseOR(F.shiftrightunsigned(x, 3)).bitwiseAND(F.lit(0x1111111111111111))
    unequal = F.aggregate(F.zip_with(one, other, lambda x, y: F.bit_count(differs(x.bitwiseXOR(y)))), F.lit(0), lambda n, x: n + x)
    return F.greatest(F.lit(0.0), 1 - unequal / BINS * 16 / 15)


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as 256 hexadecimal digits, one for each bin."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")
