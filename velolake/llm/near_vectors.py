"""Link embeddings that point almost the same way."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.operators.components import connected_components
from velolake.plans.sizing import materialize

# Numbers in one tile of vectors, two of which a task holds at once. Each vector is sent out once for
# every tile of its label, so tiles are as large as memory comfortably allows.
TILE = 2**22
# Vectors on each side of one matrix product.
BLOCK = 1024


def link_groups(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Give the ends of each link (``x``, ``y``) one common ``root``, the smallest of their groups."""
    while len(x):
        a, b = root[x], root[y]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]
        apart = root[x] != root[y]
        x, y = x[apart], y[apart]


def tile_links(units: np.ndarray, split: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each unit vector's number of links and the first member of its group.

    The vectors before ``split`` meet those after it; with ``split`` 0 all meet each other.
    """
    counts, root = np.zeros(len(units), np.int64), np.arange(len(units))
    for i in range(0, split or len(units), BLOCK):
        rows = slice(i, min(i + BLOCK, split or len(units)))
        for j in range(split or i, len(units), BLOCK):
            columns = slice(j, j + BLOCK)
            near = units[rows] @ units[columns].T >= cosine
            if i == j:
                near = np.triu(near, 1)
            if near.any():
                counts[rows] += near.sum(1)
                counts[columns] += near.sum(0)
                # Links within a group that is known already, such as many copies, add nothing to it.
                x, y = np.nonzero(near & (root[rows, None] != root[None, columns]))
                link_groups(root, x + i, y + j)
    return counts, root


def dealt_to_tiles(vectors: DataFrame) -> DataFrame:
    """The vectors with their ``_tile``, once for each pair of tiles (``_low``, ``_high``) of their label that they are compared in."""
    crowd = vectors.groupBy("label", "size").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    crowd = materialize(crowd.select("label", "size", F.ceil(F.col("_n") * F.col("size") / TILE).cast("int").alias("_tiles")))
    tiled = vectors.join(crowd, ["label", "size"]).withColumn("_tile", F.pmod(F.xxhash64("vec_id"), "_tiles").cast("int"))
    # An id on several rows weighs as much as a join of these rows by id gives; such ids are rare, so that their list stays small.
    repeated = materialize(vectors.groupBy("vec_id").agg(F.count(F.lit(1)).cast("int").alias("_rows")).where("_rows > 1"))
    others = F.array_repeat(F.sequence(F.lit(0), F.col("_tiles") - 1), F.coalesce("_rows", F.lit(1)))
    tiled = tiled.join(repeated, "vec_id", "left").withColumn("_other", F.explode(F.flatten(others)))
    return tiled.select(*vectors.columns, "_tile", F.least("_tile", "_other").alias("_low"), F.greatest("_tile", "_other").alias("_high"))


def near_vectors(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Each vector with ``n_links``, its ``component_id`` and whether it is ``kept``.

    Two vectors link when their labels are equal and their cosine, in double
    precision, is ``cosine`` or more. All vectors of a label are compared: they are
    dealt to large tiles, and each task multiplies one pair of tiles block by block.
    Tasks return counts and one link per vector, never all pairs.

    Vectors that are null, empty, zero or hold null or non-finite components, and
    those without a label, link with nothing and keep themselves. Vectors of
    different lengths never link. ``vec_id`` tells vectors apart.
    """
    kind = np.float32 if embeddings.schema["embedding"].dataType.elementType.typeName() == "float" else np.float64

    def usable(batches):
        for batch in batches:
            out = []
            for key, vector, label in zip(*(c.to_pylist() for c in batch.columns)):
                if not vector or label is None or None in vector:
                    continue
                values = np.array(vector, kind)
                if 0 < np.abs(values).max() < np.inf:
                    out.append((key, label, len(values), values.tobytes()))
            columns = list(zip(*out)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["vec_id", "label", "size", "vector"])

    def compare(pdf):
        pdf = pdf.sort_values("_tile")
        units = np.frombuffer(b"".join(pdf["vector"]), kind).reshape(len(pdf), -1).astype(np.float64)
        units /= np.abs(units).max(1, keepdims=True)
        units /= np.sqrt((units**2).sum(1, keepdims=True))
        ids, low, high = pdf["vec_id"].to_numpy(), pdf["_low"].iloc[0], pdf["_high"].iloc[0]
        split = 0 if low == high else int((pdf["_tile"] == low).sum())
        if low != high and split in (0, len(pdf)):
            return pd.DataFrame({"vec_id": [], "n": [], "root": []}, dtype="int64")
        counts, root = tile_links(units, split, cosine)
        linked = np.flatnonzero(counts)
        return pd.DataFrame({"vec_id": ids[linked], "n": counts[linked], "root": ids[root[linked]]})

    rows = embeddings.select("vec_id", "embedding", F.col("label").cast("long"))
    vectors = materialize(rows.mapInArrow(usable, "vec_id long, label long, size int, vector binary"))
    found = dealt_to_tiles(vectors).groupBy("label", "size", "_low", "_high").applyInPandas(compare, "vec_id long, n long, root long")
    found = materialize(found)
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "vec_id")
    linked = found.groupBy("vec_id").agg(F.sum("n").alias("n_links")).join(groups, "vec_id")
    component = F.coalesce("component", "vec_id")
    return embeddings.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
