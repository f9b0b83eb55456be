"""Joining near-duplicate documents by the Jaccard similarity of their word shingles.

Sets that are similar share at least one of their first shingles in any common order. So documents
meet in blocks of such shingles, widespread ones last in the order. In each block a signature tree
prunes pairs by their greatest possible overlap; sets that the remaining pairs connect form a
cluster, and are compared in full where their cluster is brought together. Documents are first
linked to a few pivots of their blocks. No step lists the pairs of a group: each gives only as many
as connect its sets, and sets already connected are not compared again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trailhead.llm.components import components
from trailhead.llm.joining import connect, joining_pairs
from trailhead.llm.repeat_sketch import RepeatedKeys, repeated_keys
from trailhead.llm.shared_files import table, written
from trailhead.llm.shingles import SHINGLE_BITS, ShingleSets, shingle_sets
from trailhead.llm.signature_tree import SignatureTree, signature
from trailhead.llm.word_hashes import mixed

SIMILAR_PERCENT = 80
#: A shingle in so many rows of one batch, and so many rows of the table, goes last in the order.
WIDESPREAD_IN_BATCH, WIDESPREAD = 3, 100
#: log2 of the cells in which widespread shingles are marked; others on the same cell go last too.
MARK_BITS = 24
#: Pivots of each block that its documents are compared with.
PIVOTS = 2
#: Sets in one part of a block or cluster, about; larger ones are split, and their parts compared two by two.
PART_SETS = 2_048
#: Shingles in one part of a cluster, about.
PART_SHINGLES = 1 << 20
#: Parts into which the partners of one set are dealt when pairs are compared.
PAIR_PARTS = 8


def widespread_marks(docs: DataFrame) -> np.ndarray:
    """A bitmap of widespread shingles. Any order of shingles gives the same links, so this only saves work."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sets.shingles for sets in shingle_sets(batch["text"])]
            shingles = np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64)
            starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]])) if len(shingles) else np.zeros(0, int)
            counts = np.diff(np.append(starts, len(shingles)))
            many = counts >= WIDESPREAD_IN_BATCH
            cells = (mixed(shingles[starts[many]]) >> np.uint64(64 - MARK_BITS)).astype(np.int32)
            yield pa.record_batch({"cell": pa.array(cells), "rows": pa.array(counts[many], pa.int64())})

    cells = docs.select("text").mapInArrow(count, "cell int, rows long").groupBy("cell").agg(F.sum("rows").alias("rows"))
    marks = np.zeros(1 << MARK_BITS, bool)
    # At most one number for each cell of the bitmap.
    marks[cells.where(F.col("rows") >= WIDESPREAD).select("cell").toArrow()["cell"].to_numpy()] = True
    return np.packbits(marks, bitorder="little")


def first_shingles(sets: ShingleSets, marks: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each set of which similar sets share at least one, and the set of each."""
    sizes = sets.sizes()
    text = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    cells = mixed(sets.shingles) >> np.uint64(64 - MARK_BITS)
    last = (marks[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1
    order = np.sort((text << np.uint64(48)) | (last.astype(np.uint64) << np.uint64(SHINGLE_BITS)) | sets.shingles)
    needed = sizes - -(-sizes * percent // 100) + 1
    place = np.arange(len(order)) - np.repeat(sets.first[:-1], sizes)
    chosen = place < np.repeat(needed, sizes)
    return order[chosen] & np.uint64((1 << SHINGLE_BITS) - 1), text[chosen].astype(np.int64)


def postings(docs: DataFrame, percent: int) -> DataFrame:
    """``shingle, node, size`` of the first shingles that may occur in two sets; a node is a distinct set."""
    context = docs.sparkSession.sparkContext
    marks = context.broadcast(widespread_marks(docs))

    def keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for sets in shingle_sets(batch["text"]):
            yield mixed(first_shingles(sets, marks.value, percent)[0])

    sketch = repeated_keys(docs.select("text"), keys_of)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sets in shingle_sets(batch["text"]):
                shingles, text = first_shingles(sets, marks.value, percent)
                may = sketch.may_repeat(mixed(shingles))
                shingles, text = shingles[may], text[may]
                yield pa.record_batch(
                    {
                        "shingle": pa.array(shingles.astype(np.int64)),
                        "node": pa.array(sets.names()[text]),
                        "size": pa.array(sets.sizes()[text].astype(np.int32)),
                    }
                )

    posted = written(docs.select("text").mapInArrow(post, "shingle long, node long, size int").distinct(), "shingle-postings")
    sketch.release()
    marks.destroy()
    return posted


def sets_of(docs: DataFrame, nodes: DataFrame, encoded: Callable[[np.ndarray], bytes]) -> tuple[DataFrame, RepeatedKeys]:
    """``node, elements`` of the sets that ``nodes`` names, and of a few others; and the sketch to release once they are stored.

    Elements are ``encoded`` where the text is read. A set comes once for each batch of texts that
    holds it.
    """

    def names(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        # Twice, so that the sketch marks every one of them.
        yield np.repeat(mixed(batch["node"].to_numpy().view(np.uint64)), 2)

    wanted = repeated_keys(nodes.select("node"), names)

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for sets in shingle_sets(batch["text"]):
                found, sizes = sets.names(), sets.sizes()
                may = wanted.may_repeat(mixed(found.view(np.uint64))) & (sizes > 0)
                rows = [row for row in np.flatnonzero(may).tolist() if int(found[row]) not in seen]
                rows = list({int(found[row]): row for row in rows}.values())
                seen.update(found[rows].tolist())
                held = [encoded(sets.shingles[sets.first[row] : sets.first[row + 1]]) for row in rows]
                yield pa.record_batch({"node": pa.array(found[rows], pa.int64()), "elements": pa.array(held, pa.binary())})

    return docs.select("text").mapInArrow(elements, "node long, elements binary"), wanted


def packed(elements: np.ndarray) -> bytes:
    """Shingles in six bytes each."""
    return elements.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpacked(held: bytes) -> np.ndarray:
    wide = np.zeros((len(held) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(held, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def similar(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets reach the similarity."""
    pairs = written(pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PAIR_PARTS))), "candidate-pairs")
    # The set of ``a`` goes to each part once, and is compared there with one ``b`` after the other.
    sides = pairs.select("a", "part", F.col("b").alias("node")).union(pairs.select("a", "part", "a").distinct())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by pair and part, the set of ``a`` first; sets may be repeated."""
        owner, own = None, None
        for batch in batches:
            links = []
            for a, node, held in zip(*(batch[name].to_pylist() for name in ("a", "node", "elements")), strict=True):
                if a == node:
                    owner, own = a, unpacked(held)
                    continue
                if a != owner:
                    raise ValueError(f"set {a} is missing: the texts changed while they were read")
                both = np.sort(np.concatenate([own, unpacked(held)]))
                common = int((both[1:] == both[:-1]).sum())
                if 100 * common >= percent * (len(both) - common):
                    links.append((a, node))
            yield pa.record_batch({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    sets, sketch = sets_of(docs, sides.select("node").distinct(), packed)
    held = sides.join(sets, "node")
    by_pair = held.repartition("a", "part").sortWithinPartitions("a", "part", F.col("node") != F.col("a"))
    links = written(by_pair.select("a", "node", "elements").mapInArrow(compare, "a long, b long"), "links")
    sketch.release()
    return links


def pivot_pairs(posted: DataFrame, percent: int) -> DataFrame:
    """Nodes with pivots of their blocks, if they share many of their first shingles."""
    # Nodes are hashes, so the one nearest to a mask, bit by bit, is a pivot drawn at random.
    masks = mixed(np.arange(1, PIVOTS + 1, dtype=np.uint64)).view(np.int64).tolist()
    drawn = [F.min(F.col("node").bitwiseXOR(F.lit(mask))).bitwiseXOR(F.lit(mask)) for mask in masks]
    pivots = posted.groupBy("shingle").agg(F.array_distinct(F.array(*drawn)).alias("pivots"), F.count("*").alias("sets"))
    pivots = pivots.where("sets > 1").select("shingle", F.explode("pivots").alias("pivot"))
    met = posted.join(pivots, "shingle").where("node <> pivot")
    many = F.col("shared") * 200 >= F.col("size") * (100 - percent)
    return (
        met.groupBy("node", "size", "pivot").agg(F.count("*").alias("shared")).where(many)
        .select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b"))
        .distinct()
    )


def in_parts(rows: DataFrame, parts: Column) -> DataFrame:
    """``rows`` with ``part, low, high``: once for each pair of parts of their group that holds their own part."""
    return (
        rows.withColumn("parts", parts.cast("int"))
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .drop("parts", "other")
    )


def links_by_group(rows: DataFrame, keys: list[str], links: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """``a, b`` that ``links`` finds among the rows of each group, a group being the rows with equal ``keys``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group; the last group of a batch may go on in the next."""
        rest: list[pa.Table] = []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if not len(table):
                continue
            if rest and any(rest[-1][key][-1] != table[key][0] for key in keys):
                yield from found(pa.concat_tables(rest), [0])
                rest = []
            values = [table[key].to_numpy() for key in keys]
            starts = [0, *(np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1).tolist()]
            if len(starts) > 1:
                yield from found(pa.concat_tables([*rest, table.slice(0, starts[1])]), [0])
                if len(starts) > 2:
                    yield from found(table.slice(starts[1], starts[-1] - starts[1]), [start - starts[1] for start in starts[1:-1]])
                rest = []
            rest.append(table.slice(starts[-1]))
        if rest:
            yield from found(pa.concat_tables(rest), [0])

    def found(table: pa.Table, starts: list[int]) -> Iterator[pa.RecordBatch]:
        groups = [table.slice(start, end - start) for start, end in zip(starts, [*starts[1:], len(table)], strict=True)]
        pairs = [links(group) for group in groups if len(group) > 1]
        if pairs:
            a, b = np.unique(np.concatenate(pairs, axis=1), axis=1)
            yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, "a long, b long")


def open_clusters(docs: DataFrame, posted: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``node, cluster``: nodes of different ``groups`` (node, component) share one if signature trees can't rule the pair out."""
    by_size = Window.partitionBy("shingle").orderBy("size")
    # Sets without a neighbour of similar size in the block have no partner there.
    near = (F.lag("size").over(by_size) * 100 >= F.col("size") * percent) | (F.col("size") * 100 >= F.lead("size").over(by_size) * percent)
    paired = posted.withColumn("near", near).where("near").drop("near")
    grouped = written(paired.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "grouped-postings")
    blocks = grouped.groupBy("shingle").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("sets"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members")
    )
    # Shingles of one passage mostly have the same sets; one of them is enough.
    blocks = blocks.where("least <> most").groupBy("members", "sets").agg(F.min("shingle").alias("shingle"))
    met = written(in_parts(grouped.join(blocks.select("shingle", "sets"), "shingle"), F.ceil(F.col("sets") / PART_SETS)), "open-blocks")

    signatures, sketch = sets_of(docs, met.select("node").distinct(), signature)
    signatures = written(signatures.withColumnRenamed("elements", "signature").dropDuplicates(["node"]), "signatures")
    sketch.release()

    def candidates(block: pa.Table) -> np.ndarray:
        """Each set with the least one that candidate pairs lead to."""
        nodes, sizes, known = (block[name].to_numpy() for name in ("node", "size", "component"))
        if (known == known[0]).all():
            return np.zeros((2, 0), np.int64)
        labels = np.arange(len(nodes))
        for a, b in SignatureTree(sizes.astype(np.int64), known, block["signature"].to_pylist()).pairs(percent, labels):
            connect(labels, a, b)
        least = np.full(len(nodes), np.iinfo(np.int64).max)
        np.minimum.at(least, labels, nodes)
        least = least[labels]
        return np.stack([least, nodes])[:, least != nodes]

    keys = ["shingle", "low", "high"]
    rows = met.join(signatures, "node").select(*keys, "node", "size", "component", "signature")
    return components(links_by_group(rows, keys, candidates)).withColumnRenamed("component", "cluster")


def cluster_links(docs: DataFrame, posted: DataFrame, groups: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar sets of each of ``clusters`` (node, cluster) which ``groups`` (node, component) leave apart."""
    members = (
        posted.select("node", "size").distinct().join(clusters, "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    )
    members = written(members, "cluster-members")
    totals = members.groupBy("cluster").agg(F.count("*").alias("sets"), F.sum("size").alias("shingles"))
    parts = F.greatest(F.ceil(F.col("sets") / PART_SETS), F.ceil(F.col("shingles") / PART_SHINGLES))
    dealt = in_parts(members.join(totals, "cluster"), parts)

    def compared(cluster: pa.Table) -> np.ndarray:
        # A set comes once for each batch of texts that holds it.
        nodes, rows = np.unique(cluster["node"].to_numpy(), return_index=True)
        cluster = cluster.take(rows)
        # Sets of one part meet where that part stands alone.
        alone = cluster["low"][0] == cluster["high"][0]
        sides = np.arange(len(nodes)) if alone else cluster["part"].to_numpy()
        a, b = joining_pairs([unpacked(held) for held in cluster["elements"].to_pylist()], cluster["component"].to_numpy(), sides, percent)
        return np.stack([nodes[a], nodes[b]])

    keys = ["cluster", "low", "high"]
    sets, sketch = sets_of(docs, members.select("node"), packed)
    rows = dealt.join(sets, "node").select(*keys, "part", "node", "component", "elements")
    links = written(links_by_group(rows, keys, compared), "cluster-links")
    sketch.release()
    return links


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col, n_shingles, component_id``.

    Two documents link when their sets of five-word shingles have a Jaccard similarity of at least
    ``percent``; ``component_id`` is the smallest id that links lead to. Null and wordless texts
    have no shingles and link with nothing, so they name themselves. Rows that repeat an id are
    treated as documents of their own. A null id is never named unless its whole component has
    none. Other columns are ignored. An empty table gives no rows.
    """
    texts = docs.select(F.col(text_col).alias("text"))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(sets.names(), sets.sizes()) for sets in shingle_sets(batch["text"])]
            nodes, sizes = (np.concatenate(part) for part in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
            yield pa.record_batch({"id": batch["id"], "node": pa.array(nodes), "size": pa.array(sizes.astype(np.int64))})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    named = written(rows.mapInArrow(name, "id long, node long, size long"), "named-sets")
    posted = postings(texts, percent)
    links = similar(texts, pivot_pairs(posted, percent), percent)
    groups = components(links)
    more = cluster_links(texts, posted, groups, open_clusters(texts, posted, groups, percent), percent)
    joined = components(links.union(more))
    grouped = named.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.where("size > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    return grouped.join(least, "component", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return near_duplicates(table(spark, folder, "documents"))
