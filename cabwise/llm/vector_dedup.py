"""Near-duplicate vectors by sorted projection passes.

In each pass every vector gets a key of random sign bits, strung together; rows
are put in the order of their keys, and each vector is compared with a bounded
number of followers. Vectors at a small angle share most bits, so they meet in
some pass. Links found in all passes are united to components.

How many passes that takes depends on how many vectors there are and how they
crowd. So a sample of them gets made partners, each at the least cosine in a
random direction. These go through the passes like all others, and rounds of
passes are added until nearly all of them have been met. Each round doubles the
window, so that few rounds suffice however dense the table is.

Of equal vectors one stands for all, with their number as its weight. A vector
that makes up much of the table is therefore compared once.

A window is too small for a dense group, whose members link with all others.
So within each component all pairs are then compared, in blocks of bounded
size that are tasks of their own: no link inside a component is missed, and
only counts leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.graph import connected_components
from cabwise.storage import saved

LEAST_COSINE = 0.95
# Passes in a round.
PASSES = 16
WINDOW = 24
# The share of made partners that may remain unmet, and how many are made: about so many, and one for 16 vectors at most.
MOST_MISSED = 0.005
PARTNERS, LEAST_APART = 4000, 16
# Sign bits in a key; they are compared from the first to the last.
BITS = 62
# Vectors in a block of the comparison within components.
BLOCK = 512


def unit_vectors(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """(usable, unit vectors of the usable ones in doubles).

    Null, empty and zero vectors and those with null or non-finite components
    aren't usable. All usable vectors of a call must have one length.
    """
    rows = [np.asarray(v, dtype=np.float64) if v is not None else np.zeros(0) for v in vectors]
    usable = np.array([bool(len(v) and np.isfinite(v).all() and v.any()) for v in rows], dtype=bool)
    if not usable.any():
        return usable, np.zeros((0, 0))
    matrix = np.stack([v for v, ok in zip(rows, usable, strict=True) if ok])
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return usable, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _partners(matrix: np.ndarray, least_cosine: float, seed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """(made, partners): for each unit vector one just above the least cosine, where there can be one."""
    aside = np.random.default_rng(seed).normal(size=matrix.shape)
    aside -= np.einsum("ij,ij->i", aside, matrix)[:, None] * matrix
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    cosine = least_cosine + 1e-6 * (1 - least_cosine)
    partners = cosine * matrix + np.sqrt(max(0.0, 1 - cosine**2)) * aside
    made = np.einsum("ij,ij->i", partners, matrix) >= least_cosine + 1e-12
    made &= np.abs(np.linalg.norm(partners, axis=1) - 1) < 1e-9
    return made, partners[made]


def _units(batches: Iterator[pd.DataFrame], least_cosine: float) -> Iterator[pd.DataFrame]:
    """The usable vectors as unit vectors, and the partners made for those in the sample, under the same id."""
    for batch in batches:
        for size, rows in batch.groupby(batch["embedding"].map(lambda v: -1 if v is None else len(v))):
            usable, matrix = unit_vectors(rows["embedding"])
            if not usable.any():
                continue
            ids, sampled = rows["vec_id"].to_numpy()[usable], rows["sampled"].to_numpy()[usable]
            yield pd.DataFrame({"vec_id": ids, "size": size, "unit": [v.tobytes() for v in matrix], "made": False})
            if sampled.any():
                made, partners = _partners(matrix[sampled], least_cosine, [size, int(ids[0]) % 2**63])
                yield pd.DataFrame({"vec_id": ids[sampled][made], "size": size, "unit": [v.tobytes() for v in partners], "made": True})


def _keyed(batches: Iterator[pd.DataFrame], passes: int, turn: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for size, rows in batch.groupby("size"):
            matrix = _matrix(rows["unit"])
            planes = np.random.default_rng([size, turn]).normal(size=(matrix.shape[1], passes * BITS))
            bits = (matrix @ planes > 0).reshape(len(matrix), passes, BITS)
            yield rows.assign(keys=list(bits @ (np.int64(1) << np.arange(BITS - 1, -1, -1, dtype=np.int64))))


def _matrix(units: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(units), np.float64).reshape(len(units), -1)


def _joined(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """As few links as join the same ids as the links given: each id with the smallest it is joined to."""
    ids, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = places[: len(a)], places[len(a) :]
    label, before = np.arange(len(ids)), None
    while before is None or (label != before).any():
        before, lowest = label, np.minimum(label[left], label[right])
        label = label.copy()
        for end in (left, right, before[left], before[right]):
            np.minimum.at(label, end, lowest)
        label = label[label]
    moved = label != np.arange(len(ids))
    return pd.DataFrame({"a": ids[label[moved]], "b": ids[moved]})


def _window_links(batches: Iterator[pd.DataFrame], window: int, least_cosine: float) -> Iterator[pd.DataFrame]:
    """What joins the rows that are linked with one of their `window` followers of the same pass and length. Rows come in order.

    A made partner that is linked with a vector gives its id and null instead.
    """
    held = None
    for batch in batches:
        if not len(batch):
            continue
        known = 0 if held is None else len(held)
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        a, b, met = [], [], []
        for _, group in rows.groupby(["turn", "size"], sort=False):
            matrix, ids, new = _matrix(group["unit"]), group["vec_id"].to_numpy(), group.index.to_numpy() >= known
            made = group["made"].to_numpy()
            for step in range(1, min(window, len(group) - 1) + 1):
                near = (np.einsum("ij,ij->i", matrix[:-step], matrix[step:]) >= least_cosine) & new[step:]
                links = near & ~made[:-step] & ~made[step:]
                a.append(ids[:-step][links])
                b.append(ids[step:][links])
                met.append(ids[:-step][near & made[:-step] & ~made[step:]])
                met.append(ids[step:][near & ~made[:-step] & made[step:]])
        held = rows.tail(window).reset_index(drop=True)
        if a:
            yield _joined(np.concatenate(a), np.concatenate(b))
            yield pd.DataFrame({"a": np.concatenate(met), "b": pd.array([None] * sum(map(len, met)), "Int64")})


def _round_links(units: DataFrame, schema: str, passes: int, turn: int, window: int, least_cosine: float) -> DataFrame:
    """The links found in one round of passes, each round with projections of its own."""
    keyed = saved(units.mapInPandas(lambda b: _keyed(b, passes, turn), f"{schema}, keys array<long>"), "projections")
    # Each pass is sorted as a whole; a row at a partition's end meets its followers in another pass.
    ordered = (
        keyed.select("vec_id", "size", "unit", "made", F.posexplode("keys").alias("turn", "key"))
        .repartitionByRange("turn", "size", "key", "vec_id")
        .sortWithinPartitions("turn", "size", "key", "vec_id")
    )
    return saved(ordered.mapInPandas(lambda b: _window_links(b, window, least_cosine), "a long, b long").distinct(), "window-links")


def _block_links(left: pd.DataFrame, right: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """How many vectors those of one block are linked with in another; equal ones count as often as they occur."""
    cosines = _matrix(left["unit"]) @ _matrix(right["unit"]).T
    linked = (cosines >= least_cosine) & (left["vec_id"].to_numpy()[:, None] != right["vec_id"].to_numpy())
    return pd.DataFrame({"vec_id": left["vec_id"], "n_links": linked @ right["copies"].to_numpy()})


def near_duplicate_vectors(
    vectors: DataFrame,
    least_cosine: float = LEAST_COSINE,
    passes: int = PASSES,
    window: int = WINDOW,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """(id, n_links, component_id, kept) for each distinct id of `vectors`.

    Two vectors are linked when their cosine, in double precision, is at least
    `least_cosine`; vectors of different lengths never are. Vectors that are
    null or zero or hold null or non-finite components have no links. Rows
    without an id are left out. Of rows that repeat an id, one counts.
    Of pairs at the least cosine that have no other near neighbour, a share of
    about `MOST_MISSED` may be missed, whatever the size of the table.
    """
    ids = vectors.where(F.col(id_column).isNotNull())
    table = ids.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("embedding"))
    table = table.dropDuplicates(["vec_id"])
    apart = max(LEAST_APART, ids.count() // PARTNERS)
    sampled = table.withColumn("sampled", F.pmod(F.xxhash64("vec_id"), F.lit(apart)) == 0)
    unit_schema = "vec_id long, size int, unit binary, made boolean"
    units = saved(sampled.mapInPandas(lambda b: _units(b, least_cosine), unit_schema).withColumn("digest", F.sha2("unit", 256)), "units")
    partners, real = units.where("made"), units.where("not made")
    made = partners.count()
    # The smallest id stands for all equal vectors.
    first = F.min_by(F.struct("size", "unit"), "vec_id").alias("first")
    single = saved(real.groupBy("digest").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), first), "single-vectors")
    single = single.select("digest", "vec_id", "copies", "first.*")
    compared = single.select("vec_id", "size", "unit", F.lit(False).alias("made")).union(partners.select("vec_id", "size", "unit", "made"))

    found, turn = None, 0
    while found is None or made - found.where("b is null").select("a").distinct().count() > MOST_MISSED * made:
        links = _round_links(compared, unit_schema, passes, turn, window << turn, least_cosine)
        found, turn = links if found is None else found.union(links), turn + 1
    components = connected_components(found.where("b is not null")).withColumnRenamed("node", "vec_id")

    members = saved(single.join(components, "vec_id").select("vec_id", "component", "unit", "copies"), "members")
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    blocked = saved(members.join(sizes, "component").withColumn("block", block), "blocks")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = blocked.select("vec_id", "unit", "component", F.col("block").alias("left"), others.alias("right"))
    right = blocked.select("vec_id", "unit", "copies", "component", others.alias("left"), F.col("block").alias("right"))
    place = ["component", "left", "right"]
    counts = (
        left.groupBy(*place)
        .cogroup(right.groupBy(*place))
        .applyInPandas(lambda x, y: _block_links(x, y, least_cosine), "vec_id long, n_links long")
        .groupBy("vec_id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    of_single = saved(
        single.join(counts, "vec_id", "left")
        .join(components, "vec_id", "left")
        .select("digest", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component")),
        "vector-links",
    )
    return (
        table.select("vec_id")
        .join(real.select("vec_id", "digest").join(of_single, "digest"), "vec_id", "left")
        .select(
            F.col("vec_id").alias(id_column),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
            (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"),
        )
    )


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding"))
