"""Join texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Each of several trees holds every text under a sequence of minimum hashes, and texts that share a prefix of it meet in one
node. Short prefixes find more pairs and cost more, so the length is the longest at which pairs at the threshold still meet with the
wanted recall; it is the same for all texts. All pairs that meet are then verified on their whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_insights.llm.common import read_documents, stage
from spark_insights.llm.repeats import doubled, key_of, mix, word_hashes

TREES, FULL_DEPTH = 12, 8
#: Texts of one node that a task compares at once; larger nodes are compared block by block.
BLOCK = 1000
#: Shingles that a task gathers before it passes them on.
SHIPPED_BYTES = 32 << 20


def match_depth(threshold: float, recall: float) -> int:
    """The longest prefix at which pairs at the threshold still meet in some tree with the wanted probability."""
    depth = FULL_DEPTH
    while depth > 1 and 1 - (1 - threshold ** depth) ** TREES < recall:
        depth -= 1
    return depth


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the text's different shingles; a text of fewer words is one shingle."""
    hashes = word_hashes(text)
    if 0 < len(hashes) < words:
        return reduce(mix, hashes[1:, None], hashes[:1])
    return np.unique(doubled(hashes, 1, words)) if len(hashes) else hashes


def forest_nodes(shingles: np.ndarray, depth: int) -> np.ndarray:
    """Node of the text in each tree: a hash of the first ``depth`` minima of that tree."""
    factors = np.random.default_rng(11).integers(0, 1 << 63, TREES * FULL_DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)
    used = factors.reshape(TREES, FULL_DEPTH)[:, :depth].ravel()
    least = np.min([(shingles[i:i + 4096, None] * used).min(axis=0) for i in range(0, len(shingles), 4096)], axis=0)
    return reduce(mix, least.reshape(TREES, depth).T)


def linked_pairs(sets: list[np.ndarray], nodes: np.ndarray, tree: int, threshold: float) -> np.ndarray:
    """Matrix of the pairs that reach the threshold and did not meet in an earlier tree."""
    sizes = np.array([len(s) for s in sets])
    of = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n[shingle] > 1
    of, shingle = of[shared], np.unique(shingle[shared], return_inverse=True)[1]
    order = np.argsort(shingle, kind="stable")
    of, shingle = of[order], shingle[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    columns = max(1, (4 << 20) // len(sets))
    for begin in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, columns):
        a, b = np.searchsorted(shingle, [begin, begin + columns])
        has = np.zeros((len(sets), min(columns, int(shingle[b - 1]) + 1 - begin)), np.float32)
        has[of[a:b], shingle[a:b] - begin] = 1
        common += has @ has.T
    linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
    for earlier in range(tree):
        linked &= nodes[:, None, earlier] != nodes[None, :, earlier]
    np.fill_diagonal(linked, False)
    return linked


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows of equal keys from batches that are sorted by them."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        values = list(zip(*(batch.column(k).to_pylist() for k in keys)))
        begin = 0
        for i, value in enumerate(values):
            if value != last:
                if i > begin:
                    held.append(pa.Table.from_batches([batch.slice(begin, i - begin)]))
                if held:
                    yield pa.concat_tables(held)
                held, begin, last = [], i, value
        if len(values) > begin:
            held.append(pa.Table.from_batches([batch.slice(begin)]))
    if held:
        yield pa.concat_tables(held)


def components(edges: DataFrame) -> DataFrame:
    """The smallest member of each node's component: rows (node, root) for all nodes but the roots.

    ``edges`` has ``a`` and ``b``. Every round links nodes to the smallest neighbour of
    their neighbours, which halves distances; each round's edges are written, so lineage stays short.
    """
    edges = stage(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = stage(large, "edges")
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stage(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new


def join_near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8, recall: float = 0.99,
                         text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """Number of similar documents and class of every row.

    Two rows are linked if their shingle sets have at least the given Jaccard similarity; a class holds
    all rows that links connect, and ``class_id`` is its smallest id. Copies are compared once
    and counted in full. Links are counted inside tasks and never written out pair by pair.

    Returns ``row`` (the input row as a struct), ``class_id``, ``n_links`` and ``first_of_class``, which
    is true for exactly one row of each class. Texts without words, null ones
    included, have no links and are classes of their own. Repeated rows are linked with each other. In a class
    without any id, ``class_id`` is null.
    """
    depth = match_depth(threshold, recall)
    whole = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(key_of(F.col(row_id), whole).alias("key"), whole.alias("text"))
    key_type = keyed.schema["key"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(x.as_py(), words) for x in batch.column(1)]
            full = [i for i, s in enumerate(sets) if len(s)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(full, pa.int64())),
                pa.array([xxhash.xxh3_128_digest(sets[i].tobytes()) for i in full], pa.binary()),
                pa.array([forest_nodes(sets[i], depth).view("i8") for i in full], pa.list_(pa.int64()))],
                names=["key", "set", "nodes"])

    sketches = stage(keyed.mapInArrow(sketch, f"key {key_type}, set binary, nodes array<long>"), "sketches")
    # equal sets have equal nodes, so the smallest (key, nodes) just picks one of them
    kinds = stage(sketches.groupBy("set").agg(F.count("*").alias("copies"), F.min(F.struct("key", "nodes")).alias("one"))
                  .select("set", "copies", "one.*"), "text-kinds")

    places = kinds.select("set", "copies", "key", "nodes", F.posexplode("nodes").alias("tree", "node"))
    met_before = reduce(lambda a, b: a | b, [
        (F.col("tree") > t) & (F.min(F.col("nodes")[t]) == F.max(F.col("nodes")[t])) for t in range(TREES - 1)])
    open_nodes = (places.groupBy("tree", "node").agg(F.count("*").alias("n"), met_before.alias("known"))
                  .filter("n > 1 AND NOT known").select("tree", "node", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    wanted = (places.join(open_nodes, ["tree", "node"]).groupBy("key", "set", "copies", "nodes")
              .agg(F.collect_list(F.struct("tree", "node", "blocks")).alias("places")))
    found = keyed.join(wanted, "key").select("set", "copies", "nodes", "places", "text")

    def ship(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every text's shingles, once for each pair of blocks that its own block belongs to."""
        for batch in batches:
            rows, size = [], 0
            for row, (digest, places, content) in enumerate(zip(*(batch.column(i).to_pylist() for i in (0, 3, 4)))):
                data = shingle_set(content, words).tobytes()
                for p in places:
                    own = int.from_bytes(digest[:4], "little") % p["blocks"]
                    for other in range(p["blocks"]):
                        rows.append((row, p["tree"], p["node"], min(own, other), max(own, other), own, data))
                        size += len(data)
                        if size >= SHIPPED_BYTES:
                            yield packed(rows, batch)
                            rows, size = [], 0
            if rows:
                yield packed(rows, batch)

    def packed(rows: list[tuple], batch: pa.RecordBatch) -> pa.RecordBatch:
        of, *columns = zip(*rows)
        of = pa.array(of, pa.int64())
        return pa.RecordBatch.from_arrays(
            [*(pa.array(x, t) for x, t in zip(columns, [pa.int32(), pa.int64(), *[pa.int32()] * 3, pa.binary()])), *(batch.column(i).take(of) for i in range(3))],
            names=["tree", "node", "low", "high", "own", "shingles", "set", "copies", "nodes"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of each text within a group, and its smallest relative there."""
        for group in _groups(batches, ["tree", "node", "low", "high"]):
            digests, first = np.unique(np.array(group["set"].to_pylist(), object), return_index=True)
            group = group.take(pa.array(first))
            if len(first) < 2:
                continue
            sets = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
            linked = linked_pairs(sets, np.array(group["nodes"].to_pylist()), group["tree"][0].as_py(), threshold)
            own = group["own"].to_numpy()
            if group["low"][0].as_py() != group["high"][0].as_py():
                linked &= own[:, None] != own  # pairs inside a block are another group's
            links = linked @ group["copies"].to_numpy()
            root = np.arange(len(sets))
            while True:
                least = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
                if (least == root).all():
                    break
                root = least
            some = np.flatnonzero(links)
            if len(some):
                yield pa.RecordBatch.from_arrays([pa.array(digests[some].tolist(), pa.binary()), pa.array(digests[root[some]].tolist(), pa.binary()),
                                                  pa.array(links[some], pa.int64())], names=["a", "b", "links"])

    groups = ["tree", "node", "low", "high"]
    links = stage(found.mapInArrow(ship, "tree int, node long, low int, high int, own int, shingles binary, set binary, copies long, nodes array<long>")
                  .repartition(*groups).sortWithinPartitions(*groups)
                  .mapInArrow(verify, "a binary, b binary, links long"), "links")
    roots = components(links.select("a", "b"))
    # written first, so that the join with all rows can split a text with very many copies
    classes = stage(kinds.select("set", "copies")
               .join(links.groupBy(F.col("a").alias("set")).agg(F.sum("links").alias("links")), "set", "left")
               .join(roots.withColumnRenamed("node", "set"), "set", "left")
               .select("set", F.coalesce("root", "set").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "text-classes")
    members = stage(sketches.select("key", "set").join(classes, "set").select("key", "root", "n_links"), "class-members")
    heads = members.groupBy("root").agg(F.min(F.struct(F.col("key.id").isNull(), "key")).alias("head")).select("root", "head.key.*")
    heads = stage(heads.toDF("root", "class_id", "class_text"), "class-heads")  # written, so that the join can split a large class
    by_key = (members.join(heads, "root").select("key", "class_id", "class_text", "n_links").distinct())
    is_head = F.col("key.id").eqNullSafe(F.col("class_id")) & (F.col("key.text") == F.col("class_text"))
    turn = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (docs.select(F.struct("*").alias("row"), key_of(F.col(row_id), whole).alias("key")).join(by_key, "key", "left")
            .select("row", F.coalesce("class_id", F.col("key.id")).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    (F.col("class_text").isNull() | (is_head & (turn == 1))).alias("first_of_class")))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    return join_near_duplicates(docs).select("row.doc_id", "class_id", "n_links")
