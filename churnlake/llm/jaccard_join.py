"""Documents linked by the Jaccard similarity of their word n-grams.

Exact copies of an n-gram set form one class, and only classes are compared.

1. The order of n-gram hashes is cut into fragments (vertical partitioning).
   Each fragment counts how many of a class's n-grams there belong to another
   class too; the counts are summed per class. A class that shares less than
   the threshold of its n-grams has no link and is done.
2. What is left is small. Its shared n-grams are ordered from rare to frequent;
   two similar sets must meet in the first few (prefix filter).
3. In each n-gram's list, every class is paired with one centre only. Pairs are
   checked by partial overlaps, counted per fragment and summed.
4. Linked classes form groups. Only pairs across groups that could still reach
   the threshold by size, position and bitmap are checked as well, so a large group of
   near copies costs one pair per member, and no link between groups is lost.

Defined results for odd input: null text and text without words have an empty
set and are linked with nothing; a text shorter than an n-gram is one n-gram;
each row counts as a document, also where rows or ids repeat; an empty table
gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.llm import text_arrays as ta
from churnlake.llm.components import components
from churnlake.llm.joins import join_small
from churnlake.operators.ordering import scratch_table

#: N-grams per fragment of the hash order in the first pass.
FRAGMENT_GRAMS = 2_000_000
#: Fragments in which the overlaps of pairs are counted.
PAIR_FRAGMENTS = 4
#: Words of 64 bits, a power of two, in the bitmap that bounds what two sets share.
SIGNATURE_WORDS = 16


def ngram_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of every row, sorted within the row, each
    row's range in them (n+1 entries), and a digest of each row's set."""
    starts, ends, first = ta.word_spans(data, offsets)
    words = ta.SpanHasher(data, fold_case=True)(starts, ends)
    grams, row, _ = ta.shingles(words, first, width)
    count = np.diff(first)
    short = np.flatnonzero((count > 0) & (count < width))
    at = np.searchsorted(row, np.arange(len(count) + 1))
    sets = [np.unique(grams[a:b]) for a, b in zip(at[:-1], at[1:])]
    for r, h in zip(short, ta.sequence_hash(words, first[short], first[short + 1])):
        sets[r] = np.array([h ^ ta.mix(np.uint64(count[r]))], dtype=np.uint64)
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    flat = np.concatenate([np.zeros(0, np.uint64), *sets])
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ta.mix(flat), dtype=np.uint64)])
    return flat, bounds, ta.mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def set_members(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, digest) of every document."""

    def members(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, digests = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for _, _, data, offsets in ta.text_slices(batch.column(1)):
            _, bounds, digest = ngram_sets(data, offsets, width)
            sizes.append(np.diff(bounds))
            digests.append(digest)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(digests).view(np.int64))],
            ["doc_id", "n_shingles", "digest"],
        )

    return docs.mapInArrow(ta.per_batch(members), "doc_id bigint, n_shingles bigint, digest bigint")


def fragment_lists(texts: DataFrame, width: int, bits: int) -> DataFrame:
    """Per batch and fragment (of ``2 ** bits``), the classes and the low halves
    of their n-gram hashes there, as packed arrays."""

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams, counts, digests = [], [], []
        for _, _, data, offsets in ta.text_slices(batch.column(0)):
            flat, bounds, digest = ngram_sets(data, offsets, width)
            grams.append(flat)
            counts.append(np.diff(bounds))
            digests.append(digest)
        flat, count, digest = np.concatenate(grams), np.concatenate(counts), np.concatenate(digests)
        new = np.zeros(len(digest), dtype=bool)
        new[np.unique(digest, return_index=True)[1]] = True  # copies within the batch count once
        flat, count, digest = flat[np.repeat(new, count)], count[new], digest[new]
        fragment = (flat >> np.uint64(64 - bits)).astype(np.uint16)
        owner = np.repeat(np.arange(len(count)), count)
        order = np.argsort(fragment, kind="stable")
        ends = np.cumsum(np.bincount(fragment, minlength=1 << bits))
        low, owner, rows = (flat & np.uint64(0xFFFFFFFF)).astype(np.uint32)[order], owner[order], []
        for f, (a, b) in enumerate(zip(np.append(0, ends[:-1]), ends)):
            who, n = np.unique(owner[a:b], return_counts=True)
            if len(who):
                rows.append((f, digest[who].tobytes(), n.astype(np.uint32).tobytes(), low[a:b].tobytes()))
        columns = list(zip(*rows)) or [()] * 4
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["fragment", "sets", "counts", "grams"])

    return texts.mapInArrow(ta.per_batch(split), "fragment int, sets binary, counts binary, grams binary")


def shared_in_fragment(table: pa.Table) -> pa.Table:
    """For each class of one fragment, how many of its n-grams there are in
    another class too."""
    read = lambda c, kind: np.concatenate([np.frombuffer(x, dtype=kind) for x in table[c].to_pylist()])
    digest, count, gram = read("sets", np.uint64), read("counts", np.uint32), read("grams", np.uint32)
    new = np.zeros(len(digest), dtype=bool)
    new[np.unique(digest, return_index=True)[1]] = True
    gram, digest, count = gram[np.repeat(new, count)], digest[new], count[new]
    shared = np.bincount(np.repeat(np.arange(len(count)), count), weights=ta.repeated(gram), minlength=len(count))
    some = shared > 0
    return pa.table({"digest": digest[some].view(np.int64), "shared": shared[some].astype(np.int64)})


def ngrams_of(docs: DataFrame, width: int) -> DataFrame:
    """(digest, n, gram) rows of the given documents."""

    def grams(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = [[np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]]
        for _, _, data, offsets in ta.text_slices(batch.column(0)):
            flat, bounds, digest = ngram_sets(data, offsets, width)
            n = np.diff(bounds)
            for part, values in zip(out, (np.repeat(digest, n), np.repeat(n, n), flat)):
                part.append(values)
        digest, n, flat = map(np.concatenate, out)
        return pa.RecordBatch.from_arrays(
            [pa.array(digest.view(np.int64)), pa.array(n), pa.array(flat.view(np.int64))], ["digest", "n", "gram"]
        )

    return docs.mapInArrow(ta.per_batch(grams), "digest bigint, n bigint, gram bigint")


def _needed(n: Column, percent: int) -> Column:
    """Fewest shared n-grams of a set of ``n`` that has a link."""
    return F.ceil(n * percent / 100)


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with their sizes and how many n-grams ``both`` have."""
    a = sets.select(F.col("digest").alias("a"), "fragment", F.col("n").alias("na"), F.col("grams").alias("ga"))
    b = sets.select(F.col("digest").alias("b"), "fragment", F.col("n").alias("nb"), F.col("grams").alias("gb"))
    partial = pairs.join(a, "a").join(b, ["b", "fragment"]).select("a", "b", "na", "nb", F.size(F.array_intersect("ga", "gb")).alias("both"))
    return scratch_table(partial.groupBy("a", "b", "na", "nb").agg(F.sum("both").alias("both")), "overlaps")


def _signatures(shared: DataFrame) -> DataFrame:
    """Per class, a bitmap in which each shared n-gram flips one bit. Bits that
    differ between two classes come from n-grams that only one of them has."""
    word, bit = F.expr(f"(gram >> 6) & {SIGNATURE_WORDS - 1}"), F.expr("shiftleft(1L, CAST(gram & 63 AS INT))")
    return shared.groupBy("digest").agg(*[F.bit_xor(F.when(word == i, bit).otherwise(0)).alias(f"bits{i}") for i in range(SIGNATURE_WORDS)])


def _linked(overlaps: DataFrame, percent: int) -> DataFrame:
    return overlaps.where(100 * F.col("both") >= percent * (F.col("na") + F.col("nb") - F.col("both"))).select("a", "b")


def similar_classes(grams: DataFrame, percent: int) -> DataFrame:
    """(node, component) of linked classes, from the n-grams of those that
    share enough of them to have a link."""
    often = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    own = Window.partitionBy("digest")
    shared = scratch_table(
        grams.join(often, "gram")
        .withColumn("shared", F.count(F.lit(1)).over(own))
        .where(F.col("shared") >= _needed(F.col("n"), percent))
        .withColumn("place", F.row_number().over(own.orderBy("df", "gram"))),
        "shared-ngrams",
    )
    sets = scratch_table(
        shared.groupBy("digest", "n", F.pmod("gram", F.lit(PAIR_FRAGMENTS)).alias("fragment")).agg(F.collect_list("gram").alias("grams")),
        "ngram-sets",
    )
    prefix = shared.where(F.col("place") <= F.col("shared") - _needed(F.col("n"), percent) + 1)
    centre = prefix.groupBy("gram").agg(F.min(F.struct(F.col("n") - F.col("shared"), "digest"))["digest"].alias("b"))
    stars = prefix.join(centre, "gram").where("digest != b").select(F.col("digest").alias("a"), "b").distinct()
    overlaps = _overlaps(stars, sets)
    links = _linked(overlaps, percent)
    groups = components(links)

    placed = scratch_table(
        prefix.join(groups, prefix["digest"] == groups["node"], "left")
        .select("gram", "digest", "n", "shared", (F.col("shared") - F.col("place") + 1).alias("left"), F.coalesce("component", "digest").alias("component"))
        .join(_signatures(shared), "digest"),
        "prefixes",
    )
    counted = placed.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = (
        counted.groupBy("gram").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count(F.lit(1)).alias("groups"))
        .where("groups > 1")
    )
    # A pair across groups has a member outside the list's largest group. Two
    # sets have at most this in common: what is left of both from this n-gram
    # on, and half of what their sizes add up to beyond the bits that differ.
    outside = placed.join(largest, "gram").where("component != largest").drop("largest", "groups")
    x, y = outside.alias("x"), placed.alias("y")
    differing = sum(F.bit_count(F.col(f"x.bits{i}").bitwiseXOR(F.col(f"y.bits{i}"))) for i in range(SIGNATURE_WORDS))
    common = F.least("x.left", "y.left", (F.col("x.shared") + F.col("y.shared") - differing) / 2)
    across = (
        x.join(
            y,
            (F.col("x.gram") == F.col("y.gram"))
            & (F.col("x.component") != F.col("y.component"))
            & ((100 + percent) * common >= percent * (F.col("x.n") + F.col("y.n"))),
        )
        .select(F.least("x.digest", "y.digest").alias("a"), F.greatest("x.digest", "y.digest").alias("b"))
        .distinct()
    )
    more = _linked(_overlaps(across, sets), percent)
    return groups if more.isEmpty() else components(links.union(more))


def jaccard_components(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """(doc_id, n_shingles, component_id): the size of each document's n-gram
    set and the smallest id it can reach over links of at least ``percent``."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    members = scratch_table(set_members(docs, width), "ngram-classes")
    classes = members.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("least"), F.first("n_shingles").alias("n"))
    grams = members.agg(F.sum("n_shingles")).first()[0] or 0
    bits = max(6, min(16, (grams // FRAGMENT_GRAMS).bit_length()))
    partial = fragment_lists(docs.select("text"), width, bits).groupBy("fragment").applyInArrow(shared_in_fragment, "digest bigint, shared bigint")
    candidates = scratch_table(
        partial.groupBy("digest").agg(F.sum("shared").alias("shared")).join(classes, "digest")
        .where(F.col("shared") >= _needed(F.col("n"), percent))
        .select("digest", F.col("least").alias("doc_id")),
        "candidates",
    )
    chosen = join_small(docs, candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    grams = ngrams_of(chosen.select("text"), width).join(candidates.select("digest"), "digest", "left_semi").distinct()
    groups = similar_classes(scratch_table(grams, "ngrams"), percent)

    grouped = scratch_table(
        classes.join(groups, classes["digest"] == groups["node"], "left").select(
            "digest", "least", F.coalesce("component", "digest").alias("component")
        ),
        "classes",
    )
    named = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    of_class = grouped.join(named, "component").select("digest", "component_id")
    return members.join(of_class, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of linked rows: that with the smallest
    id, where null comes last. Rows are told apart by a tag, not by their id."""
    tagged = scratch_table(docs.withColumn("__row", F.monotonically_increasing_id()), "tagged")
    groups = jaccard_components(tagged, "__row", text, width, percent).select(F.col("doc_id").alias("__row"), "component_id")
    ids = tagged.select("__row", F.col(doc_id).alias("id"))
    members = scratch_table(groups.join(ids, "__row"), "members")
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "__row"))["__row"]
    kept = scratch_table(members.groupBy("component_id").agg(first.alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1"), "kept")
    extra = scratch_table(join_small(members, kept, "component_id").where("__row != kept").select("__row"), "similar")
    return join_small(tagged, extra, "__row", "left_anti").drop("__row")
