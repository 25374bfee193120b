"""Near-duplicate documents by SimHash, found through Golay-code fuzzy hashing.

Each document gets a 64-bit fingerprint of its word shingles. Two documents are
linked if their fingerprints differ in at most two bits, and linked documents
form groups.

To find the links, a fingerprint is cut into three segments. Two errors leave
one segment whole and, in cyclic order, at most one error in the next (see
``fuzzy_keys``). The whole segment is matched as it is. The next is padded to
23 bits and decoded with the perfect binary Golay code: a word's home is its
nearest codeword, at most three bits away, so a word one bit further off still
has that codeword within four bits. Matching every codeword within four bits of
one word with the home of the other therefore finds every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmap.llm.components import connected_components
from hearthmap.session import ensure_checkpoint_dir

BITS = 64
SEED = 42

#: Lowest bit and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

#: Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the (23, 12) Golay code.
GOLAY = 0b101011100011

#: Members of a bucket from which on its links are found without comparing pairs.
LARGE_BUCKET = 256

#: Shingles counted at a time, so that a very long text needs little memory.
SPAN = 255 * 256


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number.

    ASCII letters are lower-cased and words end at ASCII white space. A bit is
    set if more than half of the shingles' hashes have it. A text of fewer words
    is one shingle; without a word the fingerprint is zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle, len(words)))), strict=False)
    digest = xxhash.xxh64_intdigest
    ones, total = np.zeros(BITS, np.int64), 0
    while hashes := [digest(b" ".join(run), SEED) for run in islice(runs, SPAN)]:
        total += len(hashes)
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8), bitorder="little").reshape(-1, BITS)
        for block in np.array_split(bits, -(-len(bits) // 255)) if len(bits) > 255 else [bits]:
            # up to 255 ones fit in a byte, so eight bit counts add up in one number
            ones += block.view(np.uint64).sum(axis=0, dtype=np.uint64).view(np.uint8)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.int64)[0])


def golay_neighbours() -> tuple[np.ndarray, np.ndarray]:
    """Tables for decoding 23-bit words.

    The first gives each bit's remainder by the generator. The second has, for
    each remainder, the bits to flip to reach each codeword within four bits,
    nearest first, filled up with -1: one codeword or, if the nearest is three
    bits away, six.
    """
    remainders = np.zeros(23, np.int64)
    for bit in range(23):
        r = 1 << bit
        for top in range(bit, 10, -1):
            if r >> top & 1:
                r ^= GOLAY << (top - 11)
        remainders[bit] = r
    flips = np.full((2048, 6), -1, np.int64)
    filled = np.zeros(2048, np.int64)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            r = int(np.bitwise_xor.reduce(remainders[list(bits)])) if bits else 0
            flips[r, filled[r]] = sum(1 << b for b in bits)
            filled[r] += 1
    return remainders, flips


def fuzzy_keys(fingerprints: np.ndarray, remainders: np.ndarray, flips: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Bucket keys of fingerprints: ``(positions, keys, whether they are homes)``.

    Each of the three keys of a fingerprint holds one segment as it is and the
    codeword index of the next in cyclic order. With errors (e1, e2, e3) of at
    most two in all, some segment has none while the next has at most one.
    """
    parts = [(fingerprints.view(np.uint64) >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1) for low, width in SEGMENTS]
    for k in range(3):
        whole, word = parts[k], parts[(k + 1) % 3]
        remainder = np.zeros(len(word), np.int64)
        for bit in range(23):
            remainder ^= np.where(word >> bit & 1, remainders[bit], 0)
        for nth in range(6):
            flip = flips[remainder, nth]
            at = np.flatnonzero(flip >= 0)
            # the code is cyclic, so the upper 12 bits tell codewords apart
            yield at, (k << 34 | whole[at] << 12 | (word[at] ^ flip[at]) >> 11), nth == 0


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links.
    ``max_bits`` may be 0, 1 or 2. Texts that are NULL, empty or without a word
    have fingerprint zero and are linked like any other. Repeated rows each come
    back; a row without ``doc_id`` belongs to its group but does not name it.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("links can differ in 0, 1 or 2 bits")
    ensure_checkpoint_dir(docs.sparkSession)

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    prints = docs.select("doc_id", hashed(F.col("text").cast("binary")).alias("fp")).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    linked = distinct.join(roots, "fp").checkpoint()
    groups = linked.join(linked.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    named = distinct.join(groups.select("fp", "component_id"), "fp", "left").select(
        "fp", F.coalesce("component_id", "first").alias("component_id")
    )
    return prints.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` within ``max_bits``.

    Members of ordinary buckets are compared in pairs. Fingerprints that meet in
    a bucket of more than ``LARGE_BUCKET`` are linked without pairs, see
    ``_links_by_variant``.
    """
    tables = golay_neighbours()

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fp = batch["fp"].to_numpy(np.int64)
            for at, key, home in fuzzy_keys(fp, *tables):
                yield pd.DataFrame({"fp": fp[at], "key": key, "home": home})

    keys = prints.mapInPandas(keyed, "fp long, key long, home boolean")
    large = keys.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > LARGE_BUCKET).select("key").checkpoint()
    members = keys.join(large, "key", "left_anti")
    pairs = members.select("key", F.col("fp").alias("a")).join(members.where("home").select("key", F.col("fp").alias("b")), "key")
    pairs = pairs.where(F.col("a") != F.col("b")).where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    crowded = keys.join(large, "key", "left_semi").select("fp").distinct()
    return pairs.select("a", "b").union(_links_by_variant(crowded, max_bits))


def _links_by_variant(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits``, in linear time.

    Two fingerprints differ in at most two bits exactly if flipping at most one
    bit in each can make them equal. So each fingerprint is filed under itself
    and its 64 one-bit variants; those filed together (65 at most) are linked to
    the smallest of them.
    """
    if max_bits == 0:
        return prints.selectExpr("fp as a", "fp as b").limit(0)
    flipped = F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda i: F.col("fp").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    filed = prints.select("fp", F.explode(F.concat(F.array("fp"), flipped)).alias("variant"))
    if max_bits == 1:
        # one of the two must be the variant itself
        return filed.alias("f").join(prints.withColumnRenamed("fp", "b"), F.col("variant") == F.col("b")).select(F.col("fp").alias("a"), "b").where("a <> b")
    smallest = filed.groupBy("variant").agg(F.min("fp").alias("b"), F.count("*").alias("n")).where("n > 1")
    return filed.join(smallest, "variant").select(F.col("fp").alias("a"), "b").where("a <> b")
