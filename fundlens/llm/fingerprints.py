"""Document fingerprints: one-permutation MinHash in packed low-order bits.

Every five-word shingle is hashed once. The top bits of the hash choose one of ``BINS`` bins
and each bin keeps its smallest hash. An empty bin borrows from a full one found by probing in
an order that depends on the empty bin alone, so two documents borrow alike. Of each bin only
``BITS`` low-order bits are stored; ``likeness`` corrects for the bins that agree by chance.

All of it is column expressions: no shuffle and no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.columns import let, words

SHINGLE = 5
BINS = 128
BITS = 8
PER_LONG = 64 // BITS
PROBES = 8
LOW_BITS = 57
LOW = (1 << LOW_BITS) - 1  # the bits of a hash below the seven that choose its bin


EMPTY = "array<bigint>"
MARKERS = [(b << LOW_BITS) | LOW for b in range(-BINS // 2, BINS // 2)]
"""One value per bin, larger than any of its hashes: it stands in where the bin is empty."""


def _shingle_hashes(h: Column) -> Column:
    """One hash per run of five word hashes; fewer than five make a single run, none make none."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(h) - SHINGLE, F.lit(0)))
    run = lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(SHINGLE)])
    return F.when(F.size(h) > 0, F.transform(starts, run)).otherwise(F.array().cast(EMPTY))


def _minima(s: Column) -> Column:
    """Each bin's smallest hash in bin order, null for an empty bin, from the sorted hashes and
    markers."""
    first = F.filter(s, lambda x, i: (i == 0) | (F.shiftright(x, LOW_BITS) != F.shiftright(F.get(s, i - 1), LOW_BITS)))
    return F.transform(first, lambda x: F.when(x.bitwiseAND(F.lit(LOW)) != LOW, x))


def _densified(minima: Column) -> Column:
    """Fill the empty bins: a few probes at random, and where all of them miss, as in very short
    documents, the full bin that ranks first for this empty one."""
    def fill(b: Column, full: Column) -> Column:
        probe = lambda i, k: F.get(b, F.pmod(F.xxhash64(i, F.lit(k)), F.lit(BINS)).cast("int"))
        ranked = lambda i: F.array_min(F.transform(
            full, lambda j: F.struct(F.xxhash64(i, j).alias("rank"), F.get(b, j).alias("hash"))))
        return F.transform(b, lambda v, i: F.coalesce(v, *[probe(i, k) for k in range(PROBES)], ranked(i)["hash"]))
    bins = F.sequence(F.lit(0), F.lit(BINS - 1))
    return let(minima, lambda b: let(F.filter(bins, lambda j: F.get(b, j).isNotNull()), lambda full: fill(b, full)))


def _packed(hashes: Column) -> Column:
    """The stored bits of every bin. They depend on the bin too, so that bins filled from one
    hash still agree by chance independently of each other."""
    bits = F.transform(hashes, lambda x, i: F.xxhash64(x, i).bitwiseAND(F.lit((1 << BITS) - 1)))
    return let(bits, lambda b: F.transform(F.sequence(F.lit(0), F.lit(BINS // PER_LONG - 1)), lambda k: F.aggregate(
        F.slice(b, k * PER_LONG + 1, F.lit(PER_LONG)), F.lit(0).cast("bigint"),
        lambda acc, v: F.shiftleft(acc, BITS).bitwiseOR(v))))


def with_fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: an ``array<bigint>`` holding ``BINS`` values of ``BITS`` bits, or empty for a
    text without words, null included. Equal texts have equal fingerprints, whatever other
    columns say."""
    def minima(hashes: Column) -> Column:
        return let(F.sort_array(F.concat(_shingle_hashes(hashes), F.lit(MARKERS))), _minima)
    hashes = F.transform(words(F.col(text)), lambda w: F.xxhash64(w))
    return df.withColumn(out, let(hashes, lambda h: F.when(F.size(h) > 0, _packed(_densified(minima(h))))
                                  .otherwise(F.array().cast(EMPTY))))


def as_hex(packed: Column) -> Column:
    """The fingerprint as lower-case hexadecimal text; '' for an empty one."""
    return F.array_join(F.transform(packed, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two documents have in common, 0 to 1. Two empty
    fingerprints are alike (1), an empty and a filled one are not (0)."""
    def unequal(x: Column) -> Column:
        folded = x
        for k in range(1, BITS):
            folded = folded.bitwiseOR(F.shiftrightunsigned(x, k))
        return F.bit_count(folded.bitwiseAND(F.lit(sum(1 << BITS * k for k in range(PER_LONG)))))
    differing = F.aggregate(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), F.lit(0),
                            lambda acc, x: acc + unequal(x))
    chance = 1 / (1 << BITS)
    agreeing = F.greatest(F.lit(0.0), (1 - differing / BINS - chance) / (1 - chance))
    return (F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0)
            .when((F.size(a) == 0) | (F.size(b) == 0), 0.0).otherwise(agreeing))
