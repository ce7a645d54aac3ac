"""Remove lines that are near-duplicates of earlier lines in the corpus, using an exact set-similarity join.

Each line is treated as a set of words. The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (WWW 2008), using only DataFrame functions:

1. Count word frequencies and sort each line's words, rarest first. Similar lines must then share a word in their
   prefixes, which cover about a fifth of each line at a threshold of 0.8.
2. Self-join the distinct sets on their prefix words, applying the length filter, the positional filter, and the
   bitmap filter of Sandes et al. (2017). This semi join retains only the few sets that have a candidate match.
3. Verify those sets against earlier candidates by computing the Jaccard similarity of their words.

Posting lists grow with the corpus, so step 2 combines each frequent word with a second word in a composite join
key: similar sets also share their next common word, at most one position past their prefixes. This spreads a hot
key across many tasks and separates sets that have no other word in common.

One earlier match is enough to remove a line, so step 3 starts with a few candidates per join key, then checks the
unmatched sets against progressively larger batches until all candidates are exhausted. This resolves large clusters
of near-duplicates without an all-pairs comparison and without missing any match.
"""

import math
import operator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from aquatally.execution import (
    Store,
    broadcast_if_small,
    cached,
    nested_literal,
    collect_bounded,
    materialize,
    working_tables,
)
from aquatally.llm.columns import (
    has_word,
    select_keyed_texts,
    let,
    lines,
    join_lookup,
    record,
    join_document_results,
    words,
)

# Words are counted in a fixed number of hash buckets. Collisions overestimate frequencies, which adds candidates
# but never loses a match, since any word ordering gives the same result.
BUCKET_BITS = 19
# A word is frequent if it appears in at least this many lines. The number of word pairs grows quadratically with
# prefix length, so only prefixes up to MAX_PAIRED_PREFIX use composite keys.
FREQUENT_WORD_LINES = 4_096
MAX_PAIRED_PREFIX = 32
FIRST_PARTNERS = 4
PARTNER_GROWTH = 32

_CLASS_SHIFT = 26
_RAREST_CLASS = -32
_DOCUMENT = ("doc_id", "text_hash")
_SHAPE = ("digest", "size", "low", "high")


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least ``threshold`` with an earlier line's.

    Replaces text and adds n_lines (the number of lines containing a word), n_removed and removed_lines (zero-based
    indices into all lines). Lines are ordered by doc_id and line number, so matches can occur within a document.
    Matching uses the original input, so a removed line can still cause later lines to be removed. Identical sets
    are detected by a 64-bit hash.

    Blank lines and null texts are preserved, and a text becomes empty if all its lines are removed. Rows with the
    same ID and text count as one document, and different texts with the same ID are ordered by hash. Rows with a
    null ID are excluded from matching: they neither lose lines nor cause removals in other rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    jaccard = JaccardThreshold(
        *Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    texts = select_keyed_texts(docs).filter("doc_id IS NOT NULL")
    with working_tables(docs.sparkSession) as store:
        signatures = _compute_signatures(texts, jaccard, store)
        postings = store(_find_candidate_postings(signatures, jaccard))
        sets = store(_find_candidate_sets(signatures, postings))
        matched = _find_near_duplicate_sets(
            texts, sets, postings, jaccard, store
        ).withColumn("matched", lit(True))
        duplicates = store(
            sets.join(matched, "digest", "left")
            .filter("copied OR matched")
            .drop("copied", "plausible")
        )
        joined, duplicate_col = join_lookup(
            signatures, duplicates, {"digest": col("digest")}, salt=_line_key()
        )
        removals = materialize(
            joined.filter(col(duplicate_col).isNotNull())
            .filter(
                col(duplicate_col)["matched"]
                | (_line_key() > col(duplicate_col)["first"])
            )
            .groupBy(*_DOCUMENT)
            .agg(sort_array(collect_set("line_no")).alias("lines"))
        )
    return join_document_results(
        docs, removals, lambda removal: _remove_lines(col("text"), removal["lines"])
    )


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard similarity threshold, stored as a fraction to avoid rounding errors at the boundary.

    The arithmetic uses integer-valued doubles, which are exact in this range and need no overflow checks.
    """

    numerator: int
    denominator: int

    def prefix_size(self, size: Column) -> Column:
        """Return the prefix length: one plus the maximum number of this set's words that a similar set can lack."""
        return (
            size.cast("bigint") * (self.denominator - self.numerator) / self.denominator
        ).cast("int") + 1

    def largest_partner(self, size: Column) -> Column:
        """Return the maximum size of a set that can be similar to one with ``size`` words."""
        return (size.cast("bigint") * self.denominator / self.numerator).cast("bigint")

    def is_reached(self, overlap: Column, total_size: Column) -> Column:
        """Return whether two sets that share ``overlap`` words meet the threshold."""
        return overlap * float(self.numerator + self.denominator) >= total_size * float(
            self.numerator
        )

    def is_plausible(self) -> Column:
        """Build the join condition that postings ``a`` and ``b`` could be the first common word of two similar sets."""
        total_size = expr("double(a.size) + b.size")
        length_bound = expr("least(a.size, b.size)")
        position_bound = expr(
            "least(double(a.size) - a.position, double(b.size) - b.position)"
        )
        bitmap_bound = (
            total_size
            - expr("bit_count(a.low ^ b.low)")
            - expr("bit_count(a.high ^ b.high)")
        ) * 0.5
        filters = (
            self.is_reached(bound, total_size)
            for bound in (bitmap_bound, length_bound, position_bound)
        )
        return reduce(operator.and_, filters, expr("a.word = b.word"))

    def holds(self, line: Column, other: Column) -> Column:
        """Return whether two lines meet the threshold, comparing their actual words rather than hashes."""
        pair = record(a=array_distinct(words(line)), b=array_distinct(words(other)))
        return let(
            pair,
            lambda x: self.is_reached(
                F.size(array_intersect(x.a, x.b)), F.size(x.a) + F.size(x.b)
            ),
        )


def _line_key() -> Column:
    return struct("doc_id", "text_hash", "line_no")


def _compute_signatures(
    texts: DataFrame, jaccard: JaccardThreshold, keep: Store
) -> DataFrame:
    """Compute the word-set digest, size, bitmap and ``prefix`` for each line that contains a word.

    ``prefix`` holds the sort keys of the prefix words plus one extra word. Each key packs the word's frequency class
    into the high bits and 26 bits of its hash into the low bits. Texts are tokenized only once.
    """
    with cached(_hash_lines(texts), StorageLevel.DISK_ONLY) as hashed:
        classes = nested_literal(_frequency_classes(hashed), "array<int>")

        def sort_key(word: Column) -> Column:
            # Arrays with non-nullable elements sort much faster.
            frequency_class = coalesce(classes[_bucket(word)], lit(0))
            return shiftleft(frequency_class, _CLASS_SHIFT).bitwiseOR(
                shiftrightunsigned(word, 32 - _CLASS_SHIFT)
            )

        prefix = F.slice(
            sort_array(transform("hashes", sort_key)),
            1,
            jaccard.prefix_size(col("size")) + 1,
        )
        return keep(
            hashed.filter("size > 0").withColumn("prefix", prefix).drop("hashes")
        )


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Compute 32-bit ``hashes`` of each line's distinct words, a digest of their 64-bit hashes, and a 128-bit bitmap.

    Each word flips one bit, so the Hamming distance between two bitmaps is at most the size of the symmetric
    difference of their word sets.
    """

    def build_bitmap(hashes_sql: str) -> Column:
        return expr(
            f"aggregate({hashes_sql}, 0L, (bits, word) -> bits ^ shiftleft(1L, word))"
        )

    long_hashes = transform(words(col("line")), lambda word: xxhash64(word))
    return (
        texts.select(
            *_DOCUMENT, posexplode(lines(col("text"))).alias("line_no", "line")
        )
        .filter("line <> ''")
        .withColumn("long_hashes", sort_array(array_distinct(long_hashes)))
        .withColumn(
            "hashes", sort_array(transform("long_hashes", lambda word: F.hash(word)))
        )
        .withColumn(
            "negative",
            expr("int(array_position(sort_array(hashes || array(0)), 0)) - 1"),
        )
        .select(
            *_DOCUMENT,
            "line_no",
            xxhash64("long_hashes").alias("digest"),
            F.size("hashes").alias("size"),
            build_bitmap("slice(hashes, 1, negative)").alias("low"),
            build_bitmap("slice(hashes, negative + 1, size(hashes))").alias("high"),
            "hashes",
        )
    )


def _bucket(word: Column) -> Column:
    return shiftrightunsigned(word, 32 - BUCKET_BITS)


def _frequency_classes(hashed: DataFrame) -> list[int]:
    """Return each hash bucket's frequency class (-32 to 31), a log-scaled count of the lines containing its words."""
    counts = (
        hashed.select(explode("hashes").alias("word"))
        .groupBy(_bucket(col("word")).alias("bucket"))
        .count()
    )
    entry = struct("bucket", least(floor(2 * log2("count")), lit(63)).alias("level"))
    pages = counts.groupBy(shiftright("bucket", 10)).agg(
        collect_list(entry).alias("page")
    )
    classes = [_RAREST_CLASS] * (1 << BUCKET_BITS)
    for buckets, levels in collect_bounded(pages.select("page.bucket", "page.level")):
        for bucket, level in zip(buckets, levels, strict=True):
            classes[bucket] += level
    return classes


def _build_postings(sets: DataFrame, jaccard: JaccardThreshold) -> DataFrame:
    """Build a positional inverted index of the sets by their prefix words.

    The join key ``word`` holds the prefix word's key in its low 32 bits and an optional second word's key in its
    high 32 bits. A frequent word is paired with each later word in the prefix. It gets a single-word key if the set
    or a potential match is too long for pairing, or if the set is so short that one common word could be enough.
    """
    size, first_word = col("size"), col("first")
    is_frequent = shiftright(first_word, _CLASS_SHIFT) >= _RAREST_CLASS + int(
        2 * math.log2(FREQUENT_WORD_LINES)
    )
    is_paired = is_frequent & (jaccard.prefix_size(size) <= MAX_PAIRED_PREFIX)
    may_match_long_set = (
        jaccard.prefix_size(jaccard.largest_partner(size)) > MAX_PAIRED_PREFIX
    )
    needs_single_key = (
        ~is_paired | may_match_long_set | (jaccard.prefix_size(size) >= size)
    )
    next_words = F.slice(
        "prefix", col("position") + 2, when(is_paired, MAX_PAIRED_PREFIX).otherwise(0)
    )
    second_words = when(needs_single_key, concat(next_words, array(lit(0)))).otherwise(
        next_words
    )
    return (
        sets.select(
            "*",
            posexplode(F.slice("prefix", 1, jaccard.prefix_size(size))).alias(
                "position", "first"
            ),
        )
        .withColumn("second", explode(second_words))
        .selectExpr(
            *_SHAPE,
            "position",
            "shiftleft(bigint(second), 32) | (first & 4294967295) AS word",
        )
    )


def _find_candidate_postings(
    signatures: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Return the postings that share a join key with a different set and pass all filters."""
    postings = _build_postings(signatures.select(*_SHAPE, "prefix").distinct(), jaccard)
    right_df = postings.alias("b").hint("merge")
    return postings.alias("a").join(
        right_df, jaccard.is_plausible() & expr("a.digest <> b.digest"), "left_semi"
    )


def _find_candidate_sets(signatures: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the ``first`` line key of each set with an exact duplicate (``copied``) or a candidate (``plausible``)."""
    return (
        signatures.select("digest", _line_key().alias("place"))
        .unionByName(postings.select("digest"), allowMissingColumns=True)
        .groupBy("digest")
        .agg(
            F.min("place").alias("first"),
            (count("place") > 1).alias("copied"),
            bool_or(col("place").isNull()).alias("plausible"),
        )
        .filter("copied OR plausible")
    )


def _find_near_duplicate_sets(
    texts: DataFrame,
    sets: DataFrame,
    postings: DataFrame,
    jaccard: JaccardThreshold,
    store: Store,
) -> DataFrame:
    """Return the digests of sets that are near-duplicates of an earlier set."""
    candidates = sets.filter("plausible").select("digest", "first")
    line_refs = candidates.groupBy("first.doc_id", "first.text_hash").agg(
        collect_list(struct("digest", "first.line_no")).alias("wanted")
    )
    records = let(
        lines(col("text")),
        lambda all_lines: transform(
            "wanted", lambda ref: _get_line_record(ref, all_lines)
        ),
    )
    # Deduplicate, since repeated document rows yield the same lines and would multiply every candidate pair.
    line_texts = store(
        texts.join(broadcast_if_small(store(line_refs)), list(_DOCUMENT))
        .select(inline(records))
        .distinct()
    )
    hot_keys = store(
        postings.groupBy("word")
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > FIRST_PARTNERS)
    )
    joined, lookup_col = join_lookup(
        postings.join(candidates, "digest"),
        hot_keys,
        {"word": col("word")},
        salt=col("digest"),
    )
    # Derive a pseudorandom rank within each join key from the digest, without moving a key's postings to one partition.
    rank = coalesce(col(lookup_col)["crowd"], lit(0)) * (
        shiftrightunsigned("digest", 11) / 2.0**53
    )
    ranked = store(joined.withColumn("turn", rank).drop(lookup_col))

    matched = line_texts.select("digest").limit(0)
    max_rank = ranked.agg(F.max("turn")).first()[0]
    batch_start, batch_end = 0, FIRST_PARTNERS
    while max_rank is not None and batch_start <= max_rank:
        unmatched = (
            ranked.join(broadcast_if_small(matched), "digest", "left_anti")
            if batch_start
            else ranked
        )
        batch = ranked.filter((col("turn") >= batch_start) & (col("turn") < batch_end))
        pairs = unmatched.alias("a").join(
            batch.alias("b"), jaccard.is_plausible() & expr("b.first < a.first")
        )
        pairs = store(pairs.selectExpr("a.digest", "b.digest AS partner").distinct())
        matched = store(
            matched.union(store(_verified(pairs, line_texts, jaccard))).distinct()
        )
        batch_start = batch_end
        batch_end = batch_end * PARTNER_GROWTH
    return matched


def _get_line_record(line_ref: Column, all_lines: Column) -> Column:
    return record(digest=line_ref.digest, line=all_lines[line_ref.line_no])


def _verified(
    pairs: DataFrame, wording: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    digests = broadcast_if_small(
        pairs.select(explode(array("digest", "partner")).alias("digest"))
    )
    candidate_lines = wording.join(digests, "digest", "left_semi")
    return (
        pairs.join(candidate_lines.toDF("partner", "other"), "partner")
        .join(candidate_lines, "digest")
        .filter(jaccard.holds(col("line"), col("other")))
        .select("digest")
    )


def _remove_lines(text: Column, removed: Column) -> Column:
    def rebuild_text(all_lines: Column) -> Column:
        retained = transform(
            array_except(sequence(lit(0), F.size(all_lines) - 1), removed),
            lambda i: all_lines[i],
        )
        removed_indices = coalesce(removed, array().cast("array<int>"))
        return record(
            text=when(removed.isNull(), text).otherwise(array_join(retained, "\n")),
            n_lines=F.size(F.filter(all_lines, has_word)).cast("bigint"),
            n_removed=F.size(removed_indices).cast("bigint"),
            removed_lines=removed_indices,
        )

    return let(lines(text), rebuild_text)
