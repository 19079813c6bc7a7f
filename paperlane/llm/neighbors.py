"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

Vectors are scaled to the longest one and given one more component that makes
them all equally long; then the largest inner product is the smallest
distance.  Each table hashes a vector by a few random projections, cut into
slots of equal width.  A neighbour at a known distance lies in each slot
around the query with a probability that follows from the normal distribution,
so buckets are visited in the order of their probability, until it adds up to
the wanted success.  What the tables find is merged and ranked by the exact
inner product.

The typical distance comes from a few queries that are compared with all
vectors.  So are, at the end, those whose buckets held too few.  Every vector is in the index.  Large buckets are split over tasks.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlane.llm.storage import written

TABLES = 2
SLOT = 1.0
#: Chance that at least one table's visited buckets hold a neighbour.
SUCCESS = 0.97
#: Queries that are compared with everything to learn how far neighbours are.
PROBED = 64
#: Vectors of one bucket in one task at most.
GROUP = 4096


def probes(at: np.ndarray, reach: float, success: float) -> list[tuple[int, ...]]:
    """Buckets around the projections ``at`` (in slots), most likely first, until a neighbour at distance ``reach`` is in one with this chance."""
    span = math.ceil(4 * reach / SLOT)
    sides = []
    for x in at:
        base = math.floor(x)
        edge = [0.5 * (1 + math.erf((base + k - x) * SLOT / reach / math.sqrt(2))) for k in range(-span, span + 2)]
        sides.append(sorted(((b - a, base + k - span) for k, (a, b) in enumerate(zip(edge, edge[1:])) if b > a), reverse=True))
    chance = lambda pick: math.prod(side[k][0] for side, k in zip(sides, pick))
    start = (0,) * len(sides)
    queue, seen, found, total = [(-chance(start), start)], {start}, [], 0.0
    while queue and total < success:
        p, pick = heapq.heappop(queue)
        total -= p
        found.append(tuple(side[k][1] for side, k in zip(sides, pick)))
        for d in range(len(pick)):
            following = (*pick[:d], pick[d] + 1, *pick[d + 1 :])
            if following[d] < len(sides[d]) and following not in seen:
                seen.add(following)
                heapq.heappush(queue, (-chance(following), following))
    return found


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _best(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k rows with the largest inner product for each query, without the query's own."""
    ids, own = rows["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, left, right = ids[order], _matrix(queries["vector"]), _matrix(rows["vector"])[order]
    parts = []
    for first in range(0, len(own), 512):
        score = left[first : first + 512] @ right.T
        score[own[first : first + 512, None] == ids] = -np.inf
        # Ties go to the smaller id, so everything level with the k-th value stays until the end.
        level = -np.partition(-score, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1] - 1e-9
        q, r = np.nonzero((score >= level[:, None]) & (score > -np.inf))
        # The products above are rounded by their place in the matrix; these are the same for equal vectors.
        exact = np.einsum("ij,ij->i", left[first + q], right[r])
        rank = np.lexsort((ids[r], -exact, q))
        q, r, exact = q[rank], r[rank], exact[rank]
        nth = np.arange(len(q)) - np.searchsorted(q, q)
        parts.append(pa.table({"query_id": own[first + q[nth < k]], "vec_id": ids[r[nth < k]], "score": exact[nth < k]}))
    return pa.concat_tables(parts)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


def nearest_neighbors(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (vec_id, embedding) for each row that meets ``is_query``.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; ties go to the smaller vec_id.  A query's own vec_id is
    never its neighbour, and a repeated vec_id is listed once.  Vectors that
    are null, zero, or hold null or non-finite components take no part, nor do
    those whose length is not the most common one.
    """
    spark = vectors.sparkSession
    usable = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    rows = vectors.where("vec_id is not null").where(usable).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims = sizes["size"]
    rows = rows.where(F.size("vector") == dims)
    longest = rows.agg(F.max(norm)).first()[0]
    queries = rows.where(is_query).withColumnRenamed("vec_id", "query_id")
    # Of equal vectors only the smallest ids can be among the nearest, one more than k as one may be the query.
    rows = written(rows.withColumn("copy", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("copy") <= k + 1).drop("copy"), "vectors")

    few = queries.orderBy(F.xxhash64("query_id"), "query_id").limit(PROBED).toArrow()
    if not few.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found_schema = "query_id long, vec_id long, score double"
    compare = lambda batches: (b for batch in batches if batch.num_rows for b in _best(few, pa.Table.from_batches([batch]), k).to_batches())
    known = _ranked(rows.mapInArrow(compare, found_schema), k).toArrow().to_pylist()
    lengths = dict(zip(few["query_id"].to_pylist(), np.linalg.norm(_matrix(few["vector"]), axis=1)))
    apart = [max(0.0, 2 - 2 * r["score"] / (lengths[r["query_id"]] * longest)) for r in known]
    reach = max(0.05, float(np.sqrt(np.quantile(apart, 0.9)))) if apart else 1.0

    # Buckets of some thousand vectors, whatever their number.
    hashes = max(3, math.ceil(math.log(max(1, sizes["n"] / GROUP), 4)))
    random = np.random.default_rng(11)
    lines, shifts = random.normal(size=(TABLES, dims + 1, hashes)), random.uniform(size=(TABLES, hashes))

    def index(batches):
        for batch in batches:
            if batch.num_rows:
                scaled = _matrix(batch["vector"]) / longest
                scaled = np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))[:, None]])
                for table in range(TABLES):
                    slots = np.floor(scaled @ lines[table] / SLOT + shifts[table]).astype(np.int64)
                    names = [f"{table}:{','.join(map(str, x))}" for x in slots.tolist()]
                    yield pa.RecordBatch.from_pydict({"bucket": names, "vec_id": batch["vec_id"], "vector": batch["vector"]})

    def visit(batches):
        chance = 1 - (1 - SUCCESS) ** (1 / TABLES)
        for batch in batches:
            if batch.num_rows:
                given = _matrix(batch["vector"])
                given = given / np.linalg.norm(given, axis=1)[:, None]
                for table in range(TABLES):
                    visits = [probes(x, reach, chance) for x in given @ lines[table][:dims] / SLOT + shifts[table]]
                    row = np.repeat(np.arange(len(visits)), [len(v) for v in visits])
                    names = [f"{table}:{','.join(map(str, x))}" for v in visits for x in v]
                    yield pa.RecordBatch.from_pydict({"bucket": names, "query_id": batch["query_id"].take(pa.array(row)), "vector": batch["vector"].take(pa.array(row))})

    members = written(rows.mapInArrow(index, "bucket string, vec_id long, vector array<double>"), "buckets")
    shares = members.groupBy("bucket").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("shares"))
    split = members.join(shares, "bucket").withColumn("share", F.pmod(F.xxhash64("vec_id"), "shares").cast("int")).drop("shares")
    visits = queries.mapInArrow(visit, "bucket string, query_id long, vector array<double>").join(shares, "bucket")
    visits = visits.withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares")

    def rank(own: pa.Table, asked: pa.Table) -> pa.Table:
        if own.num_rows and asked.num_rows:
            return _best(asked, own, k)
        return pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]).empty_table()

    found = split.groupBy("bucket", "share").cogroup(visits.groupBy("bucket", "share")).applyInArrow(rank, found_schema)
    ranked = written(_ranked(found, k).select("query_id", "rank", "vec_id", "score"), "ranked")
    wanted = min(k, rows.select("vec_id").distinct().limit(k + 1).count() - 1)
    whole = ranked.groupBy("query_id").agg(F.count("*").alias("n")).where(F.col("n") >= wanted)
    short = written(queries.join(whole, "query_id", "left_anti"), "short") if wanted else queries.limit(0)
    n_short = short.count()
    if not n_short:
        return ranked
    blocks, shares = (F.lit(math.ceil(n / GROUP)) for n in (n_short, sizes["n"]))
    each = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    asked = short.withColumn("block", F.pmod(F.xxhash64("query_id"), blocks).cast("int")).withColumn("share", each(shares))
    own = rows.withColumn("share", F.pmod(F.xxhash64("vec_id"), shares).cast("int")).withColumn("block", each(blocks))
    compared = own.groupBy("block", "share").cogroup(asked.groupBy("block", "share")).applyInArrow(rank, found_schema)
    return ranked.join(short.select("query_id"), "query_id", "left_anti").unionByName(_ranked(compared, k).select(*ranked.columns))
