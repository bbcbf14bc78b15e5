"""Near-duplicate groups of documents by the Jaccard similarity of their word n-grams.

Two documents link when their n-gram sets overlap by at least a given share of
their union; a group is everything reachable over links. The join is exact:

1. Documents with equal sets fall into one class, and only classes are compared.
2. Each class keeps the prefix of its n-grams that any similar set must share,
   rarest first, so common passages seldom bring documents together.
3. Within the classes that share a prefix n-gram, each is compared with one of
   them first. In a large group of copies this joins most of the group with as
   many comparisons as it has members.
4. Where many classes that share an n-gram are still apart, they are dealt into
   blocks and compared within these, which joins groups of looser copies.
5. Only classes still apart are joined with each other. Pairs must pass the
   length, position and suffix filters, then are verified once on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from plume.llm.components import components
from plume.llm.words import groups, mix, windows, words
from plume.session import new_scratch_dir, remove_scratch_dir

#: Counters that order n-grams by frequency. Every n-gram of the corpus is counted in one of them.
COUNTERS = 1 << 19
#: Marks that tell which documents to read again, and as many that tell which of their sets to send on.
#: The few others that share both marks are dropped in a later join.
SLOTS = 1 << 22
#: Marks that tell which rows may have to go.
MARKS = 1 << 20
#: 64-bit words of the parity sketch behind the suffix filter. Sets of over LONG members, which
#: fill it, have a second one that grows with them.
SKETCH, LONG = 8, 1024
#: Classes in a block. Links to a few of them are enough to hold a group of copies together.
BLOCK = 64


def gram_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """The distinct n-gram hashes of each text, ascending; a shorter text is one gram, an empty one none."""
    found = words(column)
    hashes, at = windows(found, n)
    cuts = np.searchsorted(at, found.firsts)
    sets = []
    for i, (first, count) in enumerate(zip(found.firsts, found.counts)):
        if 0 < count < n:
            powers = np.arange(1, 2 * count, 2, dtype=np.uint64)
            sets.append(mix((found.hashes[first : first + count] * powers).sum(keepdims=True) + np.uint64(count)))
        else:
            sets.append(np.unique(hashes[cuts[i] : cuts[i + 1]]))
    return sets


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _set_id(grams: np.ndarray) -> np.uint64:
    return mix(np.array([mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum() + np.uint64(len(grams))], np.uint64))[0]


def _sketch(grams: np.ndarray, size: int = SKETCH) -> np.ndarray:
    """One parity bit per hash bucket: two sketches differ in at most as many bits as their sets in members."""
    odd = np.bincount((grams >> np.uint64(32)) % np.uint64(64 * size), minlength=64 * size) & 1
    return np.packbits(odd.astype(bool)).view(np.uint64)


def gram_counts(docs: DataFrame, n: int) -> np.ndarray:
    """How often the n-grams of each counter occur in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in groups(batches):
            hashes, _ = windows(words(batch.column("text")), n)
            total += np.bincount((hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        slots = np.flatnonzero(total)
        yield pa.record_batch({"slot": pa.array(slots, pa.int32()), "n": pa.array(total[slots])})

    rows = docs.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    table = rows.toArrow()  # at most COUNTERS rows
    counts = np.zeros(COUNTERS, np.int64)
    counts[table["slot"].to_numpy()] = table["n"].to_numpy()
    return counts


def _signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Each document's set: id, size, sketch, and the n-grams that a similar set must share, rarest first."""
    counts = docs.sparkSession.sparkContext.broadcast(gram_counts(docs, n).astype(np.uint32))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            sets = gram_sets(batch.column("text"), n)
            prefixes = []
            for grams in sets:
                size = len(grams) + 1 + (-percent * len(grams)) // 100 if len(grams) else 0
                order = np.argsort(counts.value[grams % np.uint64(COUNTERS)], kind="stable")
                prefixes.append(grams[order[:size]])
            yield pa.record_batch({
                "id": batch.column("id"),
                "text_key": batch.column("text_key"),
                "node": pa.array(np.array([_set_id(s) for s in sets], np.uint64).view(np.int64)),
                "n": pa.array([len(s) for s in sets], pa.int64()),
                "sketch": _lists([_sketch(s) for s in sets]),
                "wide": _lists([_sketch(s, 1 << (len(s) // 64).bit_length()) if len(s) > LONG else s[:0] for s in sets]),
                "prefix": _lists(prefixes),
            })

    kind = docs.schema["id"].dataType.simpleString()
    arrays = "sketch array<long>, wide array<long>, prefix array<long>"
    return docs.mapInArrow(sign, f"id {kind}, text_key long, node long, n long, {arrays}")


def _sets_of(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """The whole sets of the classes in ``wanted`` (node, id), from one document of each."""
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS)).cast("int").alias("slot")
    own = (F.pmod("node", F.lit(SLOTS)) + SLOTS).cast("int")
    marks = np.zeros(2 * SLOTS, bool)  # of documents, then of classes
    marks[wanted.select(F.explode(F.array(slot, own)).alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    marks = docs.sparkSession.sparkContext.broadcast(np.packbits(marks))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(marks.value).astype(bool)
        picked = (b.filter(pa.array(marked[b.column("slot").to_numpy()])) for b in batches)
        for batch in groups(picked):
            sets = gram_sets(batch.column("text"), n)
            nodes = np.array([_set_id(s) for s in sets], np.uint64)
            kept = np.flatnonzero(marked[SLOTS + (nodes % np.uint64(SLOTS)).astype(np.int64)])
            yield pa.record_batch({"node": pa.array(nodes[kept].view(np.int64)), "grams": _lists([sets[i] for i in kept])})

    found = docs.select(slot, "text").mapInArrow(read, "node long, grams array<long>")
    return found.join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"])


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    left, right = (sets.select(F.col("node").alias(x), F.col("grams").alias(f"set_{x}")) for x in "ab")
    both = pairs.join(left, "a").join(right, "b").withColumn("shared", F.size(F.array_intersect("set_a", "set_b")))
    union = F.size("set_a") + F.size("set_b") - F.col("shared")
    return both.where(100 * F.col("shared") >= percent * union).select("a", "b")


def _grouped(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Each document (id, text_key) with its set's size ``n``, its group's ``root`` and smallest id."""
    spark = docs.sparkSession
    run = new_scratch_dir(spark, "near-duplicates")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    signed = saved(_signatures(docs, n, percent), "signed")
    classes = saved(signed.where("n > 0").groupBy("node").agg(
        F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("n", "sketch", "wide", "prefix"))), "classes")
    same = Window.partitionBy("gram")  # one shuffle of all prefixes
    met = saved(classes.select("node", "n", F.posexplode("prefix").alias("place", "gram")).select(
        "*", F.min(F.struct("node", "n")).over(same).alias("first"), F.count("*").over(same).alias("size")).where("size > 1"), "met")

    sizes = F.col("n_a") + F.col("n_b")
    near_size = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")

    def few_differ(bits: Column) -> Column:
        return (100 + percent) * bits <= (100 - percent) * sizes

    differ = sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH)), F.lit(0))
    bits = F.zip_with("wide_a", "wide_b", lambda v, w: F.bit_count(v.bitwiseXOR(w)))
    wide_differ = F.aggregate(bits, F.lit(0), lambda total, bit: total + bit)

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        for x in "ab":
            own = classes.select(F.col("node").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("n", "sketch", "wide")))
            pairs = pairs.join(own, x)
        close = few_differ(differ) & ((F.size("wide_a") != F.size("wide_b")) | few_differ(wide_differ))
        pairs = saved(pairs.where(close).select("a", "b"), f"{name}-pairs")
        wanted = classes.join(pairs.select("a").union(pairs.select("b")).toDF("node"), "node", "left_semi")
        # Both joins read the sets from one shuffle by class.
        return saved(_verified(pairs, _sets_of(docs, wanted, n), percent), name)

    firsts = met.select(F.col("first.node").alias("a"), F.col("first.n").alias("n_a"), F.col("node").alias("b"),
                        F.col("n").alias("n_b"))
    links = linked(firsts.where((F.col("a") != F.col("b")) & near_size).select("a", "b").distinct(), "first")

    # Grams of two classes are done. Of the others only those whose classes are still apart matter.
    def still_apart(links: DataFrame, name: str) -> DataFrame:
        rows = (met.where("size > 2").select("gram", "node", "n", "place", "size")
                .join(components(links, f"{run}/{name}-components"), "node", "left")
                .withColumn("root", F.coalesce("root", "node")))
        several = rows.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
        return saved(rows.join(several.select("gram"), "gram", "left_semi")
                     .join(classes.select("node", "sketch"), "node"), name)

    def pairs_within(rows: DataFrame, *keys: str) -> DataFrame:
        left, right = (rows.select(*keys, *(F.col(c).alias(f"{c}_{x}") for c in rows.columns if c not in keys)) for x in "ab")
        return left.join(right, list(keys)).where(
            (F.col("node_a") < F.col("node_b")) & (F.col("root_a") != F.col("root_b")) & near_size & few_differ(differ))

    def ends(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()

    apart = still_apart(links, "apart")
    if apart.where(F.col("size") > BLOCK).head(1):
        # Each class goes into one block, by the most common of its grams.
        homes = apart.groupBy("node").agg(F.max(F.struct("size", "gram")).alias("home"), *(
            F.first(c).alias(c) for c in ("n", "root", "sketch")))
        block = F.pmod(F.xxhash64("node"), F.ceil(F.col("home.size") / BLOCK))
        homes = homes.select("home.gram", block.alias("block"), "node", "n", "root", "sketch")
        links = links.union(linked(ends(pairs_within(homes, "gram", "block")), "blocks"))
        apart = still_apart(links, "apart-after-blocks")
    reach = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    pairs = pairs_within(apart, "gram").where((100 + percent) * reach >= percent * sizes)
    links = links.union(linked(ends(pairs), "rest"))

    joined = (classes.join(components(links, f"{run}/components"), "node", "left").withColumn("root", F.coalesce("root", "node")))
    least = joined.groupBy("root").agg(F.min("id").alias("component_id"))
    groups = new_scratch_dir(spark, "near-duplicate-groups")
    (signed.join(joined.join(least, "root").select("node", "root", "component_id"), "node", "left")
     .select("id", "text_key", "n", "root", "component_id").write.parquet(f"{groups}/groups"))
    remove_scratch_dir(spark, run)
    return spark.read.parquet(f"{groups}/groups")


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` (size of its set) and ``component_id``.

    ``component_id`` is the smallest id among the documents reachable over links,
    the document's own included. A null or blank text has an empty set and links
    with nothing; a text of fewer than ``n`` words counts as one n-gram. Repeated
    rows stay and share a component. Other columns are ignored, whatever their
    names. Sets are told apart by 64-bit hashes.
    """
    return _grouped(_keyed(docs, id_col, text_col), n, percent).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def one_of_each(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """The documents with one of each near-duplicate group: that with the smallest id.

    Blank documents are no copies of each other and stay. Of rows equal in id
    and text one stays. Columns of any name are kept as they are. Only rows that
    may have to go, and those that share a mark with one, are shuffled.
    """
    found = _grouped(_keyed(docs, id_col, text_col), n, percent)
    order = F.struct(F.col("id").isNull().alias("last"), "id", "text_key")
    first = found.where("n > 0").groupBy("root").agg(F.min(order).alias("first"))
    stay = first.select("first.id", "first.text_key").union(found.where("n = 0").select("id", "text_key")).distinct().select(
        F.col("id").alias("own"), F.col("text_key").alias("own_key"))
    rows = found.groupBy("id", "text_key").agg(F.count("*").alias("rows"))
    folder = f"{new_scratch_dir(docs.sparkSession, 'near-duplicate-rows')}/rows"
    mark = F.pmod(F.xxhash64("id", "text_key"), F.lit(MARKS)).alias("mark")
    rows.join(stay, F.col("id").eqNullSafe(F.col("own")) & (F.col("text_key") == F.col("own_key")), "left").where(
        "rows > 1 OR own_key IS NULL").select("id", "text_key", F.col("own_key").isNull().alias("goes"), mark).write.parquet(folder)
    doubtful = docs.sparkSession.read.parquet(folder)

    marks = F.broadcast(doubtful.select("mark").distinct())  # at most MARKS rows
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key")).withColumn(
        "mark", mark)
    go = doubtful.where("goes").select(F.col("id").alias("gone"), F.col("text_key").alias("gone_key"))
    checked = keyed.join(marks, "mark", "left_semi").join(
        go, F.col("id").eqNullSafe(F.col("gone")) & (F.col("text_key") == F.col("gone_key")), "left_anti")
    return keyed.join(marks, "mark", "left_anti").select("row.*").union(
        checked.dropDuplicates(["id", "text_key"]).select("row.*"))
