"""Documents whose word n-grams overlap: a set-similarity join by partitioned enumeration.

A document is the set of its distinct runs of ``width`` words. Two documents link when their
Jaccard similarity is at least ``percent`` / 100. Candidates come from PartEnum signatures.
Sets are put in bands of sizes, within which similar sets differ in at most k elements. For each band of
small sets the domain of all n-grams is cut into more parts than k differences can touch, and subsets
of these parts are enumerated; two similar sets agree on all elements in one subset at
least, so they share the signature made of them. Large sets agree on many parts, so the domain is cut
into smaller ones, and only as many are enumerated as it takes for one to agree: about 50 for a set
of any size. A candidate is kept if the exact sets pass.

Large groups: equal sets are one member from the start, so copies cost nothing further. In a group of members with one signature each
is compared with the next one, in an order that differs from signature to signature. If a group then still
has several components, and in them members whose sketches are alike, the members of the smaller ones are compared with all of the larger
one. Before, the n-grams that a member and a component, then two members, can have in common at most
are counted in each part of the domain; that rules out nearly all pairs that aren't similar. No pair
within a component is needed, as the result is the components.

N-grams that occur in very many documents (a licence text) would give unrelated documents
equal parts. They are left out of the domain for every document that has enough others;
the similarity itself always counts all n-grams.

Bounds: a pair of similar sets with over 40 n-grams is missed by a chance below one in 10^9, or one in 10^6 if up to half of
their n-grams are left out of the domain; for smaller sets empty subsets are signatures too, and no pair is missed.
Sketches rule out a similar pair by a chance of about one in 10^9.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.llm import text_arrays as ta
from keyloom.llm.components import components
from keyloom.llm.steps import map_batches, stored, table

#: n-grams left out of the domain number at most this many: each holds more than a 2**18th of all occurrences.
FREQUENT = 2**18
#: Up to so many differences, subsets of parts are enumerated in groups of PARTS with DROP of them left out.
FEW = 8
PARTS, DROP = 5, 2
#: Beyond, the domain is cut several times, and this many parts of each cut are signatures.
CUT_PARTS = 8
#: Documents with this share of n-grams in the domain use it alone; below, also or only all n-grams.
LEAST_SHARE = 0.5
#: Bits of a set's sketch. Two sets differ in half of them, less by their similarity.
SKETCH = 256
#: A set's sketch is compared with so many standard deviations to spare.
SPARE = 6.5
#: Parts of the domain in which a set's n-grams are counted, as bits of their hash.
COUNTED_BITS = 6


def ngram_sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct n-gram hashes of each text of a batch, and their offsets."""
    data, offsets = ta.utf8(batch.column("text"))
    data = ta.LOWER[data]
    starts, ends, word_offsets = ta.words(data, offsets)
    return ta.distinct(*ta.shingles(ta.span_hashes(data, starts, ends), word_offsets, width))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of values, modulo 2**64."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def members(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, which depends on its elements only."""
    return ta.mix(sums(ta.mix(sets + np.uint64(1)), offsets) + np.diff(offsets).astype(np.uint64)).view(np.int64)


def size_bands(percent: int) -> np.ndarray:
    """The first size of each band. Similar sets lie in one band or in two neighbours."""
    firsts = [1]
    while firsts[-1] < 2**40:
        firsts.append(firsts[-1] * 100 // percent + 1)
    return np.array(firsts)


def enumerate_parts(sets: tuple[np.ndarray, np.ndarray, int], cells: np.ndarray, groups: np.ndarray, parts: int, drop: int, name: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures from the first groups * parts of the ``cells`` that the domain is cut into, and the set of each.

    sets: hashed elements, the set that each belongs to, and the domain. Each group of parts gives one signature for each choice of all
    but ``drop`` parts. One made of fewer than ``least`` elements is left out.
    """
    value, owner, domain = sets
    cell = ((value >> np.uint64(32)) * cells[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    used = cell < groups[owner] * parts
    first = np.concatenate([[0], np.cumsum(groups * parts)])
    value, cell = value[used], cell[used] + first[owner[used]]
    count = np.bincount(cell, minlength=first[-1])
    total = sums(ta.mix(value)[np.argsort(cell, kind="stable")], np.concatenate([[0], np.cumsum(count)])).reshape(-1, parts)
    count = count.reshape(-1, parts)
    of = np.repeat(np.arange(len(groups)), groups)
    group = np.arange(len(of)) - first[of] // parts
    found, owners = [], []
    for n, kept in enumerate(combinations(range(parts), parts - drop)):
        signature = ta.mix(((name[of] * 2**32 + group) * 16 + n).astype(np.uint64) * np.uint64(2) + np.uint64(domain))
        for part in kept:
            signature = ta.mix(signature + total[:, part])
        full = count[:, list(kept)].sum(axis=1) >= least
        found.append(signature[full])
        owners.append(of[full])
    return np.concatenate(found), np.concatenate(owners)


def cuts(percent: int) -> tuple[int, float, int]:
    """How the domain is cut for large sets: size bands that share their parts, elements in a part at least, and the number of cuts.

    Similar sets agree on any one part by a chance that depends on its size only. There are as many parts as it takes for a miss in all of them to be a case in 10^9.
    """
    alike = percent / 100
    together = max(1, round(np.log(2) / -np.log(alike)))
    least = 0.38 / (1 - alike)
    sizes = np.array([least, least * alike**-together * 2 / (1 + alike)])
    agree = np.exp((alike - 1) * sizes) * -np.expm1(-alike * sizes)
    return together, least, int(np.ceil(np.log(1e-9) / np.log1p(-agree.min()) / CUT_PARTS))


def signatures(sets: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, bands: np.ndarray, percent: int, domain: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the sets and the index of the set that each belongs to. sizes: of the whole sets, of which these may be parts."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    own = np.searchsorted(bands, sizes, "right") - 1
    elements = ta.mix(sets ^ np.uint64(0x5851F42D4C957F2D))
    owner = np.repeat(np.arange(len(sizes)), np.diff(offsets))
    together, least, times = cuts(percent)
    for above in (0, 1):  # with sets of the own size band and the one below, then with the one above
        band = own + above
        k = 2 * (bands[band + 1] - 1) * (100 - percent) // (100 + percent)
        few = (sizes > 0) & (k <= FEW)
        if few.any():
            groups = np.where(few, k // (DROP + 1) + 1, 0)
            found.append(enumerate_parts((elements, owner, domain), groups * PARTS, groups, PARTS, DROP, band, 0))
        wide = band // together
        many = (sizes > 0) & (k > FEW)
        if above:  # signed already if the own band has the same parts
            many &= (wide > own // together) | (2 * (bands[own + 1] - 1) * (100 - percent) // (100 + percent) <= FEW)
        if many.any():
            cells = np.maximum(CUT_PARTS, (bands[wide * together] / least).astype(np.int64))
            groups = np.where(many, CUT_PARTS, 0)
            for cut in range(times):
                found.append(enumerate_parts((ta.mix(elements + np.uint64(cut)), owner, domain), cells, groups, 1, 0, 1_000 * (cut + 1) + wide, 1))
    return np.concatenate([f for f, _ in found]), np.concatenate([o for _, o in found])


def describe(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, member (the name of its set) and frequent: on one row of each slice, n-grams in many of its texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(ta.joined(batches)):
            sets, offsets = ngram_sets(batch, width)
            sizes = np.diff(offsets)
            names = members(sets, offsets)
            _, once = np.unique(names, return_index=True)
            ordered = np.sort(sets[np.isin(np.repeat(np.arange(len(sizes)), sizes), once)])
            edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])) if len(ordered) else np.zeros(1, np.int64)
            many = np.diff(edges) >= 4
            frequent = [{"ngram": int(g), "n": int(n)} for g, n in zip(ordered[edges[:-1][many]].view(np.int64), np.diff(edges)[many])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(np.where(sizes > 0, names, None), pa.int64()), pa.array([frequent, *[None] * (len(sizes) - 1)], pa.list_(pa.struct([("ngram", pa.int64()), ("n", pa.int64())])))], ["doc_id", "n_shingles", "member", "frequent"])

    return documents.select("doc_id", "text").transform(map_batches, run, "doc_id long, n_shingles long, member long, frequent array<struct<ngram: long, n: long>>")


def sign(documents: DataFrame, frequent: np.ndarray, width: int, percent: int) -> DataFrame:
    """signature and member. A set that many documents of one task have is signed once there."""
    common = documents.sparkSession.sparkContext.broadcast(np.sort(frequent.view(np.uint64)))
    bands = size_bands(percent)
    most_share = LEAST_SHARE + 1 - percent / 100

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in ta.slices(batches, most=ta.SMALL_SLICE_BYTES):
            sets, offsets = ngram_sets(batch, width)
            names = members(sets, offsets)
            once = np.zeros(len(names), bool)
            once[np.unique(names, return_index=True)[1]] = True
            once &= ~np.isin(names, seen) & (np.diff(offsets) > 0)
            seen = np.concatenate([seen, names[once]])
            sizes = np.diff(offsets)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            rare = ~np.isin(sets, common.value) if len(common.value) else np.ones(len(sets), bool)
            share = np.bincount(owner[rare], minlength=len(sizes)) / np.maximum(sizes, 1)
            for domain, wanted, part in ((0, once & (share >= LEAST_SHARE), rare), (1, once & (share <= most_share), np.ones(len(sets), bool))):
                kept = part & wanted[owner]
                counts = np.bincount(owner[kept], minlength=len(sizes))[wanted]
                found, owners = signatures(sets[kept], np.concatenate([[0], np.cumsum(counts)]), sizes[wanted], bands, percent, domain)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(names[wanted][owners])], ["signature", "member"])

    return documents.select("text").transform(map_batches, run, "signature long, member long")


def sketches(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """SKETCH bits for each set, as 64-bit numbers: each bit is one of its smallest element under another order."""
    full = offsets[:-1] < offsets[1:]
    bits = np.zeros((len(full), SKETCH), np.uint8)
    if full.any():
        elements = ta.mix(sets ^ np.uint64(0x2545F4914F6CDD1D))
        for i, factor in enumerate(ta.mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)):
            bits[full, i] = ta.mix(np.minimum.reduceat(elements * factor, offsets[:-1][full])) & np.uint64(1)
    return np.packbits(bits, axis=1).view(np.int64)


def keep_sets(documents: DataFrame, width: int) -> DataFrame:
    """member, n, sketch, parts (how many elements lie in each part of the domain) and elements of the set of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, most=ta.SMALL_SLICE_BYTES):
            sets, offsets = ngram_sets(batch, width)
            sizes = np.diff(offsets)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            counted = 2**COUNTED_BITS
            part = owner * counted + (sets >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)
            parts = pa.ListArray.from_arrays(np.arange(0, len(sizes) * counted + 1, counted, np.int32), np.bincount(part, minlength=len(sizes) * counted).astype(np.int32))
            sketch = pa.StructArray.from_arrays([pa.array(x) for x in np.ascontiguousarray(sketches(sets, offsets).T)], [f"s{i}" for i in range(SKETCH // 64)])
            yield pa.RecordBatch.from_arrays([pa.array(members(sets, offsets)), pa.array(sizes, pa.int64()), sketch, parts, pa.array([sets[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())], ["member", "n", "sketch", "parts", "elements"])

    fields = ", ".join(f"s{i}: long" for i in range(SKETCH // 64))
    return documents.select("text").transform(map_batches, run, f"member long, n long, sketch struct<{fields}>, parts array<int>, elements binary")


def alike(percent: int) -> str:
    """The condition on n_a, sketch_a, n_b and sketch_b that similar sets meet, and few others."""
    chance = (1 - percent / 100) / 2
    most = int(SKETCH * chance + SPARE * (SKETCH * chance * (1 - chance)) ** 0.5)
    differ = " + ".join(f"bit_count(sketch_a.s{i} ^ sketch_b.s{i})" for i in range(SKETCH // 64))
    return f"least(n_a, n_b) * 100 >= greatest(n_a, n_b) * {percent} AND {differ} <= {most}"


def common(sets: DataFrame) -> DataFrame:
    """member, its number n of n-grams, how many of them (``shared``) another of these sets has too, and how many of those lie in each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n").to_numpy()
            ngrams = np.frombuffer(b"".join(batch.column("elements").to_pylist()), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ngrams), pa.array(np.repeat(batch.column("member").to_numpy(), sizes))], ["ngram", "member"])

    owners = sets.select("member", "n", "elements").transform(map_batches, run, "ngram long, member long").groupBy("ngram").agg(F.count("*").alias("sets"), F.min("member").alias("member"))
    alone = owners.where("sets = 1").groupBy("member", F.shiftrightunsigned("ngram", 64 - COUNTED_BITS).cast("int").alias("part")).agg(F.count("*").cast("int").alias("n"))
    alone = alone.groupBy("member").agg(F.sum("n").alias("alone"), F.map_from_entries(F.collect_list(F.struct("part", "n"))).alias("alone_in"))
    shared_in = F.transform("parts", lambda n, part: n - F.coalesce(F.try_element_at("alone_in", part), F.lit(0)))
    return sets.select("member", "n", "parts").join(alone, "member", "left").select("member", "n", (F.col("n") - F.coalesce("alone", F.lit(0))).alias("shared"), shared_in.alias("parts"))


def broadcast_if_few(ids: DataFrame) -> DataFrame:
    """``ids``, broadcast unless there are very many."""
    return F.broadcast(ids) if ids.count() <= 2_000_000 else ids


def side(sets: DataFrame, name: str, *columns: str) -> DataFrame:
    """The sets as one side of pairs: the member as ``name``, other columns with it as their ending."""
    return sets.select(F.col("member").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of members whose exact sets are similar. Sizes and sketches rule out most others before."""

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = []
            for x, y in zip(batch.column("elements_a"), batch.column("elements_b")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                passed.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    near = pairs.join(side(sets, "a", "n", "sketch"), "a").join(side(sets, "b", "n", "sketch"), "b").where(alike(percent))
    near = stored(near.select("a", "b"), "near")
    asked = stored(near.select(F.explode(F.array("a", "b")).alias("member")).distinct(), "asked")
    sets = sets.join(broadcast_if_few(asked), "member", "left_semi")
    return near.join(side(sets, "a", "elements"), "a").join(side(sets, "b", "elements"), "b").transform(map_batches, exact, "a long, b long")


def late_pairs(shared: DataFrame, pairs: DataFrame, sets: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of members of different components that share a signature, aren't in ``pairs`` and may be similar."""
    known = sets.select("member", "n", "sketch").join(found.withColumnRenamed("node", "member"), "member", "left").withColumn("component", F.coalesce("component", "member"))
    known = stored(known, "components")
    apart = shared.select("signature", "member").distinct().join(known.select("member", "component"), "member")
    # In a group of two, both have been compared.
    open_groups = apart.groupBy("signature").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("size")).where("x <> y AND size > 2").select("signature")
    apart = stored(apart.join(open_groups, "signature", "left_semi"), "apart")
    described = apart.join(known.select("member", "n", "sketch"), "member")
    one, other = (described.select("signature", *(F.col(c).alias(f"{c}_{name}") for c in ("member", "component", "n", "sketch"))) for name in "ab")
    apart = one.join(other, (one.signature == other.signature) & F.expr(f"component_a <> component_b AND {alike(percent)}"), "left_semi")
    apart = stored(apart.select("signature", F.col("member_a").alias("member"), F.col("component_a").alias("component")), "apart")

    asked = stored(apart.select("component").distinct(), "asked")
    known = stored(known.join(broadcast_if_few(asked), "component", "left_semi").select("member", "component"), "components")
    counts = common(sets.join(broadcast_if_few(known.select("member")), "member", "left_semi"))
    known = stored(known.join(counts, "member"), "common")

    in_common = ["least(shared_a, shared_b)", "aggregate(zip_with(parts_a, parts_b, (x, y) -> least(x, y)), 0L, (sum, x) -> sum + x)"]
    may_link = " AND ".join(f"{100 + percent} * {most} >= {percent} * (n_a + n_b)" for most in in_common)
    named = lambda side: [F.col(c).alias(f"{c}_{side}") for c in ("n", "shared", "parts")]
    most_in = F.array(*(F.max(F.col("parts")[part]) for part in range(2**COUNTED_BITS)))
    whole = stored(known.groupBy("component").agg(F.count("*").alias("size"), F.min("n").alias("n"), F.max("shared").alias("shared"), most_in.alias("parts")), "bounds")
    apart = apart.join(whole.select("component", "size"), "component").select("signature", "member", F.struct("size", "component").alias("own"))
    larger = apart.select("signature", F.col("own").alias("other"), F.col("own.component").alias("component")).distinct().join(whole.select("component", *named("b")), "component")
    asked = apart.join(known.select("member", *named("a")), "member").join(larger, "signature").where(f"own < other AND {may_link}")
    asked = stored(asked.select("member", "component").distinct(), "asked")
    asked = asked.join(known.drop("component"), "member").select("component", F.col("member").alias("a"), *named("a"))
    rest = asked.join(known.select("component", F.col("member").alias("b"), *named("b")), "component").where(may_link)
    rest = rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return rest.join(pairs, ["a", "b"], "left_anti")


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links of similar sets lead to.

    documents: doc_id and text; other columns are ignored. A-Z count as a-z, words are runs of bytes
    other than white space. A text of fewer words than ``width`` is one n-gram. A null or blank
    text has none and links with nothing. Rows that repeat a doc_id are described one by one and
    share the component if their texts do. An empty table gives no rows.
    """
    described = stored(describe(documents, width), "ngram-sets")
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    frequent = described.select(F.explode("frequent").alias("f")).groupBy("f.ngram").agg(F.sum("f.n").alias("n")).where(F.col("n") > total / FREQUENT).select("ngram")
    frequent = np.array([r[0] for r in frequent.collect()], np.int64)

    order = Window.partitionBy("signature").orderBy(F.xxhash64("signature", "member"))
    shared = sign(documents, frequent, width, percent).select("signature", "member", F.lag("member").over(order).alias("before"), F.lead("member").over(order).alias("after"))
    shared = stored(shared.where("before <> member OR after <> member"), "signatures")
    pairs = shared.where("before <> member").select(F.least("member", "before").alias("a"), F.greatest("member", "before").alias("b"))
    pairs = stored(pairs.distinct(), "pairs")

    first = described.where("member IS NOT NULL").groupBy("member").agg(F.min("doc_id").alias("doc_id"))
    wanted = stored(first.join(shared.select("member").distinct(), "member", "left_semi").select("doc_id"), "wanted")
    sets = stored(keep_sets(documents.join(broadcast_if_few(wanted), "doc_id", "left_semi"), width), "sets")
    if sets.count() > wanted.count():  # repeated ids
        sets = stored(sets.dropDuplicates(["member"]), "sets")

    edges = stored(linked(pairs, sets, percent), "links")
    found = components(edges)
    late = stored(linked(late_pairs(shared, pairs, sets, found, percent), sets, percent), "links")
    if not late.isEmpty():
        found = components(edges.union(late))

    labels = first.join(found.withColumnRenamed("node", "member"), "member", "left").select("member", "doc_id", F.coalesce("component", "member").alias("component"))
    least = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = labels.join(least, "component").select("member", "component_id")
    return described.join(labels, "member", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def query_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies over all documents: five-word n-grams, a similarity of 0.8 or more."""
    return similar_documents(table(spark, root, "documents"))
