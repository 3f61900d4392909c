"""A distributed cover tree index over embeddings.

Vectors are first normalized and deduplicated. The top level is a set of pivots, and each unit vector
is assigned to the cell of its nearest pivot. A cell is stored in the shared folder as one cover tree,
or as several if it is large. Cell pairs are pruned by covering radius, like node pairs within the trees.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    concat_ws,
    md5,
    min_by,
    pmod,
    unhex,
    when,
    xxhash64,
)

from modelyard.filesystem import Folder
from modelyard.llm.batches import flatten_binary_array, group_indices_by_value
from modelyard.llm.cover_tree import CoverTree, cosines_to_angles, build_tree, may_link
from modelyard.llm.parcels import choose_num_receivers
from modelyard.session import create_local_df
from modelyard.tasks import ship_package
from modelyard.workspace import materialize, new_scratch_path, release

TREE_PAIRS_PER_TASK = 16

_SAMPLES_PER_PIVOT = 8


@dataclass(frozen=True)
class CosineSettings:
    """Vectors are linked at a cosine similarity of ``min_cosine`` or more. Other settings only affect cost.

    Each tree holds up to roughly ``tree_size`` vectors. At most ``max_pivots`` pivots are selected
    from a sample of eight vectors per pivot; all vectors are then indexed.
    """

    min_cosine: float = 0.9
    tree_size: int = 8192
    max_pivots: int = 512


class VectorIndex(NamedTuple):
    """``rows`` holds each input row's ``id`` and the ``digest`` of its unit vector, null if it has none.

    ``tree_pairs`` lists the candidate pairs ``(a, b)`` of trees in ``folder`` that may contain links.
    """

    rows: DataFrame
    tree_pairs: DataFrame
    folder: str


class StoredTree(NamedTuple):
    """A cover tree with the digest, minimum id and row count of each of its unit vectors."""

    name: str
    tree: CoverTree
    digest: np.ndarray
    node: np.ndarray
    copies: np.ndarray

    @classmethod
    def read(cls, folder: str, name: str) -> StoredTree:
        *tree_arrays, digest, node, copies = np.load(
            io.BytesIO(Folder(folder).read(name))
        ).values()
        return cls(name, CoverTree(*tree_arrays), digest, node, copies)


def build_index(
    vectors: DataFrame, settings: CosineSettings, id_col: str, vector_col: str
) -> VectorIndex:
    spark = vectors.sparkSession
    ship_package(spark)
    ids = col(id_col).cast("bigint")
    vector = when(ids.isNotNull(), col(vector_col).cast("array<double>"))
    rows_df = vectors.select(
        ids.alias("id"), arrow_udf(_normalize_vectors, "binary")(vector).alias("unit")
    )
    rows_df = materialize(
        rows_df.withColumn("digest", unhex(md5("unit"))), "unit-vectors"
    )
    grouped = rows_df.dropna().groupBy("digest", "unit")
    distinct_df = materialize(
        grouped.agg(F.min("id").alias("node"), F.count("*").alias("copies")),
        "directions",
    )
    assigned_df = distinct_df.withColumn("place", _place(distinct_df, settings)).select(
        *distinct_df.columns, "place.*"
    )
    assigned_df = materialize(assigned_df, "cells")
    release(distinct_df)

    cells = assigned_df.groupBy("cell").agg(
        ceil(F.count("*") / settings.tree_size).alias("parts"),
        min_by("unit", "angle").alias("centre"),
        (F.max("angle") + F.min("angle")).alias("radius"),
    )
    cells = sorted(cells.collect())
    folder = new_scratch_path(spark, "cover-trees")
    tree_counts_df = create_local_df(
        spark, [cell[:2] for cell in cells], "cell string, parts bigint"
    )
    tree_name = concat_ws("-", "cell", pmod(xxhash64("digest"), col("parts")))
    members_df = assigned_df.join(broadcast(tree_counts_df), "cell").withColumn(
        "tree", tree_name
    )
    trees_df = members_df.groupBy("tree").applyInArrow(
        lambda table: _write_tree(folder, settings.min_cosine, table),
        "cell string, tree string",
    )
    trees_df = materialize(trees_df, "trees")
    release(assigned_df)
    return VectorIndex(
        rows_df, _candidate_tree_pairs(trees_df, cells, settings.min_cosine), folder
    )


def _place(distinct_df: DataFrame, settings: CosineSettings) -> Column:
    """Return each vector's ``cell`` and ``angle`` to its pivot. A dimension without pivots gets one wide cell."""
    spark = distinct_df.sparkSession
    num_pivots = min(
        settings.max_pivots, math.ceil(2 * distinct_df.count() / settings.tree_size)
    )
    sample = (
        distinct_df.orderBy("digest")
        .limit(num_pivots * _SAMPLES_PER_PIVOT)
        .select("unit")
        .toArrow()
    )
    matrices = _group_by_dimension(sample["unit"].combine_chunks())
    pivots_bc = spark.sparkContext.broadcast(
        {m.shape[1]: _farthest_point_sample(m, num_pivots) for _, m in matrices}
    )

    def assign_cells(unit_vectors: pa.Array) -> pa.Array:
        cells = np.empty(len(unit_vectors), object)
        angles = np.full(len(unit_vectors), math.pi)
        for indices, matrix in _group_by_dimension(unit_vectors):
            dim, nearest = matrix.shape[1], np.zeros(len(indices), np.int64)
            if dim in pivots_bc.value:
                cosines = matrix @ pivots_bc.value[dim].T
                nearest, angles[indices] = cosines.argmax(axis=1), cosines_to_angles(
                    cosines.max(axis=1)
                )
            cells[indices] = [f"{dim}-{pivot}" for pivot in nearest]
        return pa.StructArray.from_arrays(
            [pa.array(cells, pa.string()), angles], ["cell", "angle"]
        )

    return arrow_udf(assign_cells, "cell string, angle double")("unit")


def _farthest_point_sample(points: np.ndarray, count: int) -> np.ndarray:
    """Greedily select up to ``count`` points, each the farthest from those already selected."""
    selected, max_similarity = [0], points @ points[0]
    while len(selected) < min(count, len(points)):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, points @ points[selected[-1]])
    return points[selected]


def _candidate_tree_pairs(
    trees_df: DataFrame, cells: list[Row], min_cosine: float
) -> DataFrame:
    """Return the pairs of tree names whose cells are close enough to link, evenly partitioned."""
    cell_pairs = []
    for indices, centres in _group_by_dimension(
        pa.array([cell.centre for cell in cells], pa.binary())
    ):
        radii = np.array([cells[i].radius for i in indices])
        linkable = may_link(centres @ centres.T, radii[:, None] + radii, min_cosine)
        cell_pairs += [
            (cells[a], cells[b]) for a, b in indices[np.argwhere(np.triu(linkable))]
        ]
    spark = trees_df.sparkSession
    num_partitions = choose_num_receivers(
        spark, sum(a.parts * b.parts for a, b in cell_pairs), TREE_PAIRS_PER_TASK
    )
    neighbours_df = create_local_df(
        spark, [(a.cell, b.cell) for a, b in cell_pairs], "cell string, near string"
    )
    return (
        trees_df.toDF("cell", "a")
        .join(broadcast(neighbours_df), "cell")
        .repartition(num_partitions)
        .join(trees_df.toDF("near", "b"), "near")
        .filter((col("cell") != col("near")) | (col("a") <= col("b")))
        .select("a", "b")
        .repartition(num_partitions)
    )


def _normalize_vectors(vectors: pa.Array) -> pa.Array:
    """L2-normalize each vector and pack it as bytes. Null, empty, zero and non-finite vectors become null."""
    unit_vectors = np.full(len(vectors), None, object)
    for dim, indices in group_indices_by_value(
        pc.list_value_length(vectors).fill_null(0).to_numpy()
    ):
        matrix = (
            vectors.take(indices)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(indices), dim)
        )
        max_abs = np.abs(matrix).max(axis=1, initial=0)
        is_valid = np.isfinite(max_abs) & (max_abs > 0)
        # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
        scaled = np.ldexp(matrix[is_valid], -np.frexp(max_abs[is_valid])[1][:, None])
        for i, unit_vector in zip(
            indices[is_valid],
            scaled / np.linalg.norm(scaled, axis=1)[:, None],
            strict=True,
        ):
            unit_vectors[i] = unit_vector.tobytes()
    return pa.array(unit_vectors, pa.binary())


def _group_by_dimension(
    unit_vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group packed vectors by dimension, yielding each group's row indices and its vectors as a matrix."""
    for _, indices in group_indices_by_value(pc.binary_length(unit_vectors).to_numpy()):
        yield indices, flatten_binary_array(unit_vectors.take(indices))[0].view(
            np.float64
        ).reshape(len(indices), -1)


def _write_tree(folder: str, min_cosine: float, members: pa.Table) -> pa.Table:
    members = members.sort_by("digest")
    ((_, points),) = _group_by_dimension(members["unit"].combine_chunks())
    tree = build_tree(points, min_cosine)
    members = members.drop_columns("unit").take(tree.order)
    digests = flatten_binary_array(members["digest"].combine_chunks())[0].reshape(
        len(members), -1
    )
    buffer = io.BytesIO()
    np.savez(
        buffer, *tree, digests, members["node"].to_numpy(), members["copies"].to_numpy()
    )
    Folder(folder).write(members["tree"][0].as_py(), buffer.getvalue())
    return members.select(["cell", "tree"]).slice(0, 1)
