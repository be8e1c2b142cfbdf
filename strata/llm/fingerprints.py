"""Document fingerprints by one-permutation MinHash, in Spark expressions only.

Every shingle is hashed once.  The top bits of the hash choose one of 256 bins
and each bin keeps its smallest hash.  An empty bin borrows from a filled one:
it probes bins in an order fixed by its own number until it hits one (optimal
densification).  The low eight bits of every bin are packed into a hex string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.llm.text import let, shingle_hashes, words

BINS = 256
BIN_SHIFT = 56
EMPTY = (1 << BIN_SHIFT) - 1
PROBES = 24


def _smallest_by_bin(hashes: Column) -> Column:
    """The smallest hash of each bin, without its bin bits; EMPTY where a bin has none.

    One largest-possible hash per bin is added first, so after sorting every bin has a first element.
    """
    fillers = F.transform(F.sequence(F.lit(0).cast("bigint"), F.lit(BINS - 1).cast("bigint")),
                          lambda b: F.shiftleft(b, BIN_SHIFT).bitwiseOR(F.lit(EMPTY)))

    def firsts(s: Column) -> Column:
        bin_of = lambda h: F.shiftrightunsigned(h, BIN_SHIFT)
        return F.filter(s, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(s, i - 1))))

    return F.transform(let(F.sort_array(F.concat(hashes, fillers)), firsts), lambda h: h.bitwiseAND(F.lit(EMPTY)))


def _densified(bins: Column) -> Column:
    """Empty bins filled from the filled ones.

    After PROBES misses only a few bins can still be empty or only a few filled.  The rest take the filled
    value that ranks first under a hash of value and bin, which is the same choice for equal sets of values.
    """
    def probe(acc: Column, attempt: Column) -> Column:
        hit = lambda i: F.get(bins, F.pmod(F.xxhash64(i, attempt), F.lit(BINS)).cast("int"))
        return F.when(F.array_contains(acc, F.lit(EMPTY)),
                      F.transform(acc, lambda v, i: F.when(v == EMPTY, hit(i)).otherwise(v))).otherwise(acc)

    def rest(acc: Column) -> Column:
        filled = F.filter(bins, lambda v: v != EMPTY)
        ranked = lambda f, i: F.array_min(F.transform(f, lambda v: F.struct(F.xxhash64(v, i).alias("r"), v.alias("v"))))
        return F.when(F.array_contains(acc, F.lit(EMPTY)), let(filled, lambda f: F.transform(
            acc, lambda v, i: F.when(v == EMPTY, ranked(f, i)["v"]).otherwise(v)))).otherwise(acc)

    return let(F.aggregate(F.sequence(F.lit(1), F.lit(PROBES)), bins.cast("array<bigint>"), probe), rest)


def _packed(bins: Column) -> Column:
    def eight(group: Column) -> Column:
        lanes = [F.shiftleft(F.get(bins, group * 8 + k).bitwiseAND(F.lit(255)), 56 - 8 * k) for k in range(8)]
        out = lanes[0]
        for lane in lanes[1:]:
            out = out.bitwiseOR(lane)
        return F.lpad(F.lower(F.hex(out)), 16, "0")

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(BINS // 8 - 1)), eight), "")


def fingerprint(text: Column, shingle_words: int = 5) -> Column:
    """512 hex digits for a text; the empty string for NULL and for texts without a word.

    Equal texts have equal fingerprints.  A text shorter than a shingle counts as one shingle.
    """
    def of(hashes: Column) -> Column:
        packed = let(_smallest_by_bin(hashes), lambda b: let(_densified(b), _packed))
        return F.when(F.size(hashes) == 0, F.lit("")).otherwise(packed)

    return let(let(words(text), lambda w: shingle_hashes(w, shingle_words)), of)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles of two fingerprints, 0 to 1.

    Unequal bins agree in their low eight bits once in 256 times; the estimate takes that out.
    Two wordless texts are alike (1.0), a wordless text and any other are not (0.0).
    """
    def matching(pair: Column) -> Column:
        same = lambda i: (F.substring(pair["a"], i, 1) == F.substring(pair["b"], i, 1)).cast("int")
        return F.aggregate(F.sequence(F.lit(1), F.lit(BINS)), F.lit(0), lambda n, i: n + same(i))

    share = let(F.struct(F.unhex(a).alias("a"), F.unhex(b).alias("b")), matching) / BINS
    chance = 1 / 256
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(
        F.greatest(F.lit(0.0), (share - chance) / (1 - chance)))
