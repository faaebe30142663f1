"""Order MinHash: fingerprints whose likeness follows edit distance, not only shared content.

Everything is built from SQL functions on one row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a k-mer, hash functions (parts of a fingerprint), and k-mers that each of them selects.
SHINGLE, PARTS, CHOSEN = 2, 32, 2

# A k-mer is one positive long: 39 bits of hash, then 24 bits of position.
_PLACE_BITS = 24
_PLACE = (1 << _PLACE_BITS) - 1
_HASH = (1 << 63) - 1 - _PLACE


def _numbered(kmers: Column) -> Column:
    """Give the second and later occurrences of a k-mer hashes of their own.

    `kmers` is sorted, so equal hashes are neighbours in text order; the number
    of equal ones before an element is found by bisection.
    """

    def hashed(x: Column) -> Column:
        return F.shiftright(x, _PLACE_BITS)

    def earlier(x: Column, i: Column) -> Column:
        steps = F.array(*(F.lit(1 << b) for b in reversed(range(_PLACE_BITS))))
        alike = lambda back: (i >= back) & (hashed(F.get(kmers, i - back)) == hashed(x))
        return F.aggregate(steps, F.lit(0), lambda n, step: F.when(alike(n + step), n + step).otherwise(n))

    def rehashed(x: Column, i: Column) -> Column:
        return F.xxhash64(hashed(x), earlier(x, i)).bitwiseAND(F.lit(_HASH)).bitwiseOR(x.bitwiseAND(F.lit(_PLACE)))

    return F.transform(kmers, lambda x, i: F.when(hashed(F.get(kmers, i - 1)) == hashed(x), rehashed(x, i)).otherwise(x))


def order_minhash(text: Column | str, shingle: int = SHINGLE, parts: int = PARTS, chosen: int = CHOSEN) -> Column:
    """Fingerprint of a text: `parts` hashes in hexadecimal, 16 digits each.

    K-mers are `shingle` words in a row (one shorter k-mer if the text has
    fewer), numbered by occurrence. Each hash function selects the `chosen`
    smallest, puts them in text order and hashes that tuple. Equal texts have
    equal fingerprints; null counts as an empty text, whose one k-mer is empty.
    Positions past the first 16 million words share the last place.
    """
    words = F.split(F.trim(F.translate(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), "\t\n\x0b\x0c\r", " " * 5)), " +")
    return F.transform(F.array(words), lambda w: _fingerprint(w, shingle, parts, chosen))[0]


def _fingerprint(words: Column, shingle: int, parts: int, chosen: int) -> Column:
    def let(value: Column, use) -> Column:  # names a value, so that it is computed once
        return F.transform(F.array(value), use)[0]

    def placed(i: Column) -> Column:
        hashed = F.xxhash64(*(F.get(words, i + j) for j in range(shingle))).bitwiseAND(F.lit(_HASH))
        return hashed.bitwiseOR(F.least(i, F.lit(_PLACE)).cast("long"))

    # Hash function i is XOR with i in the top bits, a permutation of all hashes.
    # It prefers the i-th bin of hashes, so only the smallest few of each bin can be chosen.
    rest = 63 - max(1, (parts - 1).bit_length())

    def few_per_bin(kmers: Column) -> Column:
        return F.filter(kmers, lambda x, i: (i < chosen) | (F.shiftright(F.get(kmers, i - chosen), rest) != F.shiftright(x, rest)))

    def nearest(kmers: Column, mask: Column, i: Column) -> Column:
        # With every bin full, bin i is the answer; else the order by XOR gives the next best.
        return F.when(F.size(kmers) == chosen << (63 - rest), F.slice(kmers, i * chosen + 1, chosen)).otherwise(
            F.transform(F.slice(F.sort_array(F.transform(kmers, lambda x: x.bitwiseXOR(mask))), 1, chosen), lambda x: x.bitwiseXOR(mask))
        )

    def part(kmers: Column, mask: Column, i: Column) -> Column:
        in_order = F.sort_array(F.transform(nearest(kmers, mask, i), lambda x: F.struct(x.bitwiseAND(F.lit(_PLACE)).alias("at"), F.shiftright(x, _PLACE_BITS).alias("hash"))))
        return F.lpad(F.lower(F.hex(F.xxhash64(in_order["hash"]))), 16, "0")

    masks = F.array(*(F.lit(i << rest) for i in range(parts)))
    kmers = F.sort_array(F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - shingle, F.lit(0))), placed))
    chosen_by_bin = let(let(kmers, lambda k: F.sort_array(_numbered(k))), few_per_bin)
    return let(chosen_by_bin, lambda k: F.array_join(F.transform(masks, lambda mask, i: part(k, mask, i)), ""))


def likeness(one: Column | str, other: Column | str, parts: int = PARTS) -> Column:
    """Share of parts in which two fingerprints agree, from 0 to 1; null if either is null."""
    one, other = (F.col(x) if isinstance(x, str) else x for x in (one, other))
    piece = lambda x, i: F.substring(x, i * 16 + 1, F.lit(16))
    return F.size(F.filter(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: piece(one, i) == piece(other, i))) / F.when(one.isNotNull() & other.isNotNull(), F.lit(float(parts)))


def fingerprint_texts(frame: DataFrame, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """Append the fingerprint of each text; a column of that name is replaced."""
    return frame.withColumn(fingerprint, order_minhash(F.col(text)))
