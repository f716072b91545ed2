"""Link embedding vectors of high cosine similarity, in several sorted passes.

Each pass orders all vectors by random hash bits, one side of a random plane per bit, so similar vectors mostly
lie close together, and compares those in one window of the order. Every pass has its own planes and window bounds;
their number follows from the wanted recall. Verified pairs of all passes are united.

Windows have a fixed size, so crowded places are thinned out first: vectors within half the allowed angle of one
pivot are all similar to each other. Such a ball counts as one item in the passes, and only balls that
touch without surely being linked are compared vector by vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.llm.common import stage
from spark_insights.llm.near_duplicates import components
from spark_insights.operators.ranks import row_positions

#: Items of one window; every window is compared as a whole.
WINDOW = 1024
#: Rounds in which vectors join the commonest pivot of their surroundings.
BALL_ROUNDS = 4
#: Rounding errors of angles near a bound.
SLACK = 1e-7


def passes_needed(items: int, threshold: float, recall: float) -> int:
    """Passes after which a pair at the threshold has shared a window with the wanted probability."""
    if items <= WINDOW:
        return 1
    bits = math.log2(items / WINDOW) + 1  # that many leading bits must agree
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def hash_codes(vectors: np.ndarray, codes: int, seed: int) -> np.ndarray:
    """For each vector, ``codes`` numbers of 63 random bits."""
    planes = np.random.default_rng(seed).standard_normal((codes, vectors.shape[1], 63))
    weights = 1 << np.arange(62, -1, -1, dtype=np.int64)
    return np.stack([(vectors @ p > 0) @ weights for p in planes], axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel())


def unit_vectors(rows: DataFrame, codes: int, seed: int) -> DataFrame:
    """(key, unit, codes) of the vectors that can be compared.

    Left out are null and zero vectors, those with null or non-finite components, and those not of the commonest length.
    """
    usable = rows.filter(F.size("vector") > 0)
    commonest = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.filter(F.size("vector") == (commonest.n if commonest else 0))

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            raw = _matrix(batch.column(1)).astype(np.float64)  # nulls become NaN
            largest = np.abs(raw).max(axis=1)
            fine = np.flatnonzero(np.isfinite(largest) & (largest > 0))
            if len(fine):
                unit = raw[fine] / largest[fine, None]  # neither overflows nor vanishes when squared
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(fine)), _lists(unit), _lists(hash_codes(unit, codes, seed))], names=["key", "unit", "codes"])

    return usable.select("key", F.col("vector").cast("array<double>")).mapInArrow(scale, "key long, unit array<double>, codes array<long>")


def gather_balls(vectors: DataFrame, items: int, threshold: float) -> DataFrame:
    """Assign every vector to a pivot within half the threshold's angle, itself at first: adds ``pivot``, ``center`` and ``radius``.

    In each round, vectors whose leading hash bits agree hear of the pivot that most of them have.
    """
    half = math.acos(threshold) / 2 - SLACK
    bits = min(60, math.ceil(math.log2(max(items, 1))) + 3)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            key, unit, codes, pivot, center, radius, offered, offer = batch.columns
            old, angle = radius.to_numpy(), np.full(batch.num_rows, np.inf)
            some = np.flatnonzero(offered.is_valid().to_numpy(zero_copy_only=False))
            if len(some):
                at = pa.array(some)
                angle[some] = angles(np.einsum("ij,ij->i", _matrix(unit.take(at)), _matrix(offer.take(at))))
            near = angle <= half
            take = pa.array(np.where(near, batch.num_rows, 0) + np.arange(batch.num_rows))
            yield pa.RecordBatch.from_arrays(
                [key, unit, codes, pa.concat_arrays([pivot, offered]).take(take), pa.concat_arrays([center, offer]).take(take),
                 pa.array(np.where(near, angle, old))], names=["key", "unit", "codes", "pivot", "center", "radius"])

    schema = "key long, unit array<double>, codes array<long>, pivot long, center array<double>, radius double"
    balls = vectors.select("key", "unit", "codes", F.col("key").alias("pivot"), F.col("unit").alias("center"), F.lit(0.0).alias("radius"))
    for turn in range(BALL_ROUNDS):
        bucket = F.shiftright(F.col("codes")[turn], 63 - bits)
        # written, so that the join below can split a bucket with very many vectors
        offers = stage(balls.groupBy(bucket.alias("bucket"), "pivot").agg(F.count("*").alias("n"), F.first("center").alias("center"))
                       .groupBy("bucket").agg(F.sum("n").alias("rows"), F.max(F.struct("n", (-F.col("pivot")).alias("minus"), "center")).alias("most"))
                       .filter("rows > 1").select("bucket", (-F.col("most.minus")).alias("offered"), F.col("most.center").alias("offer")), "pivot-offers")
        balls = stage(balls.join(offers, bucket == offers.bucket, "left").drop("bucket").mapInArrow(move, schema), "balls")
    return balls


def angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest index that each index reaches over the pairs (a, b)."""
    root = np.arange(size)
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _compare_windows(balls: DataFrame, threshold: float) -> DataFrame:
    """Compare all items that share a window and did not in an earlier pass.

    ``balls`` has ``pivot``, ``center``, ``radius``, ``n`` and ``windows``, one per pass. The result has a row (pivot, other, links) for each
    item and window with links: ``links`` vectors are similar to all those of the item, and ``other`` is one such ball.
    In rows without ``links``, the two balls are to be compared vector by vector.
    """
    def compare(table: pa.Table) -> pa.Table:
        pivot, n, radius = (table[c].to_numpy() for c in ("pivot", "n", "radius"))
        windows, center = _matrix(table["windows"].combine_chunks()), _matrix(table["center"].combine_chunks())
        turn, cosine = table["turn"][0].as_py(), center @ center.T
        reach = math.acos(threshold) + radius[:, None] + radius + SLACK
        a, b = np.nonzero(np.triu(cosine >= np.cos(np.minimum(reach, np.pi)), 1))
        new = (windows[a, :turn] != windows[b, :turn]).all(axis=1)
        a, b = a[new], b[new]
        spread = radius[a] + radius[b]
        linked = np.where(spread == 0, cosine[a, b] >= threshold, angles(cosine[a, b]) + spread <= math.acos(threshold) - SLACK)
        open_ = ~linked & (spread > 0)
        links = np.bincount(a[linked], n[b[linked]], len(n)) + np.bincount(b[linked], n[a[linked]], len(n))
        some = np.flatnonzero(links)
        root = _roots(a[linked], b[linked], len(n))
        return pa.table({"pivot": np.r_[pivot[some], pivot[a[open_]]], "other": np.r_[pivot[root[some]], pivot[b[open_]]],
                         "links": pa.array(np.r_[links[some], np.zeros(open_.sum())].astype(np.int64),
                                           mask=np.r_[np.zeros(len(some), bool), np.ones(open_.sum(), bool)])})

    return (balls.select("pivot", "center", "radius", "n", "windows", F.posexplode("windows").alias("turn", "window"))
            .groupBy("turn", "window").applyInArrow(compare, "pivot long, other long, links long"))


def _compare_members(balls: DataFrame, open_pairs: DataFrame, threshold: float) -> DataFrame:
    """Links between the vectors of balls that touch: rows (key, pivot, other, links).

    The vectors of all balls that touch a larger one are its guests. Hosts and guests meet in blocks of bounded size.
    """
    members = balls.select("pivot", "key", "unit", "n")
    sized = open_pairs.join(balls.groupBy("pivot").agg(F.first("n").alias("n")), "pivot")
    sized = sized.join(balls.groupBy(F.col("pivot").alias("other")).agg(F.first("n").alias("m")), "other")
    a_hosts = F.struct("n", "pivot") > F.struct(F.col("m").alias("n"), F.col("other").alias("pivot"))
    pairs = stage(sized.select(F.when(a_hosts, F.col("pivot")).otherwise(F.col("other")).alias("host"),
                               F.when(a_hosts, F.col("other")).otherwise(F.col("pivot")).alias("pivot"),
                               F.greatest("n", "m").alias("host_n"), F.least("n", "m").alias("guest_n")), "touching-balls")
    hosts = pairs.groupBy("host").agg(F.ceil(F.max("host_n") / WINDOW).cast("int").alias("host_blocks"),
                                      F.ceil(F.sum("guest_n") / WINDOW).cast("int").alias("guest_blocks"))

    def in_block(blocks: str) -> Column:
        return F.pmod(F.xxhash64("key"), F.col(blocks)).cast("int")

    def all_blocks(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    at_home = members.join(hosts, members.pivot == hosts.host).select(
        "host", in_block("host_blocks").alias("x"), all_blocks("guest_blocks").alias("y"), "key", "pivot", "unit")
    visiting = members.join(pairs.select("host", "pivot"), "pivot").join(hosts, "host").select(
        "host", all_blocks("host_blocks").alias("x"), in_block("guest_blocks").alias("y"), "key", "pivot", "unit")

    def compare(table: pa.Table) -> pa.Table:
        host, key, pivot = (table[c].to_numpy() for c in ("host", "key", "pivot"))
        unit, home = _matrix(table["unit"].combine_chunks()), host == pivot
        linked = unit[home] @ unit[~home].T >= threshold
        count = np.zeros(len(key), np.int64)
        count[home], count[~home] = linked.sum(axis=1), linked.sum(axis=0)
        some = np.flatnonzero(count)
        return pa.table({"key": key[some], "pivot": pivot[some], "other": host[some], "links": count[some]})

    return (at_home.unionByName(visiting).groupBy("host", "x", "y")
            .applyInArrow(compare, "key long, pivot long, other long, links long"))


def link_similar_vectors(rows: DataFrame, threshold: float = 0.9, recall: float = 0.99, vector: str = "embedding",
                         row_id: str = "vec_id", seed: int = 5) -> DataFrame:
    """Number of similar vectors and component of every row.

    Two vectors are linked if their cosine, in double precision, is at least ``threshold``; no pair below it is ever linked, and pairs
    at the threshold are found with a probability of ``recall``, closer ones with a higher one.

    Returns ``row`` (the input row as a struct), ``n_links``, ``component_id`` (the smallest id that links reach, the row's own
    included) and ``first_of_component``, true for exactly one row of each component. Vectors that are null, empty,
    zero, not of the table's commonest length, or hold null or non-finite components have no links. Repeated rows are linked with each
    other. In a component without any id, ``component_id`` is null.
    """
    rows = stage(rows.select(F.struct("*").alias("row"), F.col(row_id).alias("id"), F.col(vector).alias("vector"),
                             F.monotonically_increasing_id().alias("key")), "vectors")
    items = rows.count()
    passes = passes_needed(items, threshold, recall)
    vectors = stage(unit_vectors(rows.select("key", "vector"), passes + BALL_ROUNDS, seed), "unit-vectors")
    members = gather_balls(vectors, items, threshold)
    sizes = members.groupBy("pivot").agg(F.count("*").alias("n"), F.max("radius").alias("radius"), F.first("center").alias("center"))
    balls = stage(sizes.join(vectors.select(F.col("key").alias("pivot"), "codes"), "pivot"), "ball-sizes")

    turns = balls.select("pivot", F.posexplode(F.slice("codes", BALL_ROUNDS + 1, passes)).alias("turn", "code"))
    shift = (F.col("turn") * (WINDOW * 5 // 8)) % WINDOW  # bounds differ from pass to pass
    windows = (row_positions(turns, "code", ["turn"], ["pivot"]).groupBy("pivot").agg(F.array_sort(F.collect_list(
        F.struct("turn", F.floor((F.col("position") - 1 + shift) / WINDOW).alias("window")))).alias("w"))  # one entry per pass
        .select("pivot", F.transform("w", lambda x: x["window"]).alias("windows")))
    found = stage(_compare_windows(balls.drop("codes").join(windows, "pivot"), threshold), "ball-links")

    sized = members.drop("codes", "center", "radius").join(balls.select("pivot", "n"), "pivot")
    single = stage(_compare_members(sized, found.filter("links IS NULL").select("pivot", "other"), threshold), "vector-links")
    roots = components(found.filter("links IS NOT NULL").select(F.col("pivot").alias("a"), F.col("other").alias("b"))
                       .unionByName(single.select(F.col("pivot").alias("a"), F.col("other").alias("b"))))
    # both tables are written before their joins, so that those can split a pivot or component with very many vectors
    by_ball = stage(balls.select("pivot", "n").join(found.groupBy("pivot").agg(F.sum("links").alias("links")), "pivot", "left")
               .join(roots.select(F.col("node").alias("pivot"), "root"), "pivot", "left")
               .select("pivot", F.coalesce("root", "pivot").alias("root"), (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links")), "links-by-ball")
    by_key = (members.select("key", "pivot").join(by_ball, "pivot")
              .join(single.groupBy("key").agg(F.sum("links").alias("more")), "key", "left")
              .select("key", "root", (F.col("links") + F.coalesce("more", F.lit(0))).alias("n_links")))
    linked = stage(rows.select("key", "id").join(by_key, "key", "left")
                   .select("key", "id", F.coalesce("root", -1 - F.col("key")).alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links")), "links-by-vector")
    heads = stage(linked.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("head")).select(
        "root", F.col("head.id").alias("component_id"), F.col("head.key").alias("head")), "component-heads")
    placed = linked.join(heads, "root")
    return rows.join(placed.select("key", "n_links", "component_id", (F.col("head") == F.col("key")).alias("first_of_component")), "key").select(
        "row", "n_links", "component_id", "first_of_component")


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and component of every embedding; the vector with the smallest id of each component is kept."""
    found = link_similar_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet").select("vec_id", "embedding"))
    return found.select("row.vec_id", "n_links", "component_id", F.col("first_of_component").alias("kept"))
