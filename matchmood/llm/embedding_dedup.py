"""Near-duplicate embeddings by an exact metric range join.

Vectors are compared as points of the unit sphere, where a cosine of at least c means a distance of at most
sqrt(2 - 2c).  Pivots cut the sphere into cells, each vector being at home in the cell of its nearest pivot.  By the
triangle inequality, a vector can only be within distance r of one in another cell if it is at most 2r further from
that cell's pivot than from its own; then it visits that cell too.  Each cell is joined on its own, in slices of a
bounded number of rows, by matrix products in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmood.llm.components import connect, lowest_linked, saved

#: Rows that a task holds from either side of a comparison.
SLICE_ROWS = 8192


def unit_rows(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True) if len(rows) else rows  # no overflow in the squares
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = 0.9,
                 pivots: int = 16) -> DataFrame:
    """Per row: vec_id, n_links (other vectors with at least this cosine), component_id (the smallest id reachable by
    links) and kept (it is that one).

    Vectors that are null, empty, zero, or hold null or non-finite numbers are linked with nothing.  Shorter vectors
    count as ending in zeros.  ``pivots`` sets how many cells there are; they never change the result.
    """
    given = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("vector", lambda x: x != 0)
    whole = given.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
    dims = whole.agg(F.max(F.size("vector"))).first()[0]
    none = given.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if dims is None:
        return none
    whole = whole.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(dims) - F.size("vector"))))
    classes = whole.groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    centres = unit_rows(pa.array([r.vector for r in classes.orderBy(F.xxhash64("vector")).limit(pivots).collect()], pa.list_(pa.float64())), dims)
    reach = 2 * np.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = np.sqrt(np.maximum(0, 2 - 2 * unit_rows(batch["vector"], dims) @ centres.T))
            home = far.argmin(axis=1)
            # Of two cells, the vectors of the earlier one visit the later one.
            row, cell = np.nonzero((far - far.min(axis=1, keepdims=True) <= reach) & (np.arange(len(centres)) >= home[:, None]))
            yield pa.RecordBatch.from_pydict({"cell": cell.astype(np.int32), "home": cell == home[row]} | {c: batch[c].take(pa.array(row)) for c in ("first", "copies", "vector")})

    placed = classes.mapInArrow(place, "cell int, home boolean, first long, copies long, vector array<double>")
    sizes = placed.groupBy("cell").agg(*[F.greatest(F.lit(1), F.ceil(F.sum(F.when(x, 1).otherwise(0)) / SLICE_ROWS)).cast("int").alias(name)
                                         for name, x in (("homes", F.col("home")), ("guests", F.lit(True)))])
    cells = placed.join(F.broadcast(sizes), "cell")  # one row a pivot
    own, guest = (F.pmod(F.xxhash64("first", F.lit(k)), F.col(n)).cast("int") for k, n in enumerate(("homes", "guests")))
    spot = lambda i, j, home: F.struct(i.alias("i"), j.alias("j"), F.lit(home).alias("resident"))
    all_homes, all_guests = (F.sequence(F.lit(0), F.col(n) - 1) for n in ("homes", "guests"))
    resident = F.transform(all_guests, lambda j: spot(own, j, True))
    visits = F.transform(F.filter(all_homes, lambda i: ~F.col("home") | (i > own)), lambda i: spot(i, guest, False))
    cells = cells.withColumn("spot", F.explode(F.when(F.col("home"), F.concat(resident, visits)).otherwise(visits)))

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, resident = (table[c].to_numpy() for c in ("first", "copies", "resident"))
        rows, at, guests = unit_rows(table["vector"], dims), np.flatnonzero(resident), np.flatnonzero(~resident)
        n_links, a, b = np.zeros(len(ids), np.int64), [], []
        for k in range(0, len(at), 1024):
            part = at[k : k + 1024]
            others = np.concatenate([guests, at[k:]]) if table["j"][0].as_py() == 0 else guests
            x, y = np.nonzero(rows[part] @ rows[others].T >= cosine)
            x, y = part[x], others[y]
            once = (resident[y] == 0) | (x < y)
            x, y = x[once], y[once]
            np.add.at(n_links, x, copies[y])
            np.add.at(n_links, y, copies[x])
            if len(x):
                ends, low = lowest_linked(x, y)
                a.append(ends)
                b.append(low)
        if not a:
            return pa.table({"vec_id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "low": pa.array([], pa.int64())})
        ends, low = lowest_linked(np.concatenate(a), np.concatenate(b))
        return pa.table({"vec_id": ids[ends], "links": n_links[ends], "low": ids[low]})

    found = saved(cells.select("cell", "spot.*", "first", "copies", "vector").groupBy("cell", "i", "j").applyInArrow(compare, "vec_id long, links long, low long"), "vector-links")
    members = whole.join(classes, "vector").select("vec_id", "first", "copies")
    parts = connect(found.select("vec_id", "low").union(members.select("vec_id", "first")), "vec_id", "low")
    links = members.join(found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links")), "first", "left").select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")).dropDuplicates(["vec_id"])
    component = F.coalesce("component", "vec_id")
    return given.select("vec_id").join(links, "vec_id", "left").join(parts.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
