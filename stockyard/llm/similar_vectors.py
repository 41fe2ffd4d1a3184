"""Near-duplicate embeddings: all links of at least a given cosine within a label, counted and grouped.

On unit vectors a cosine limit is a limit on the squared distance. The vectors are rotated,
which spreads their differences evenly, and cut into blocks of eight dimensions. If the
whole squared distance is within its budget, some block is within a proportional share,
and so is the sum of that block and the next. Each block is therefore joined on its own
within that range: vectors meet in the orthants of their first dimensions, and one of the
two also looks into every orthant that the range reaches. What any block finds is checked
on the whole vectors.

Many copies of one vector would form very many pairs, so they are gathered first. Equal
vectors count as one with a weight. Vectors within half the limiting angle of a common
centre are all linked with each other; they form a ball, and only balls are joined. Where
the angles between a vector, a ball's centre and its edge decide for the whole ball, its
members are not looked at; otherwise they are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.text import table
from stockyard.llm.vectors import matrix, usable
from stockyard.operators import connect
from stockyard.session import shared_dir

#: Dimensions of a block; four coordinates of 16 bits share a long.
_BLOCK = 8
#: Coordinates are compared in steps of this size, which costs at most one step each.
_STEP = 2.0**-14
#: Width of the cells in which the centres of balls are sought.
_GRAIN = 0.1
#: Angles closer than this to a limit are decided on the vectors themselves.
_MARGIN = 1e-6


def _unit(vectors: pa.Array, width: int) -> np.ndarray:
    x = matrix(vectors, width)
    x = x / np.abs(x).max(1, keepdims=True, initial=np.finfo(float).tiny)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def cosine_of(a: Column, b: Column, width: int) -> Column:
    """The cosine of two vectors in double precision."""

    @F.arrow_udf("double")
    def computed(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array((_unit(left, width) * _unit(right, width)).sum(1))

    return computed(a, b)


def _angle(cosine: Column) -> Column:
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))


def _rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(64).normal(size=(width, width)))[0]


def gather(vectors: DataFrame, angle: float, width: int) -> DataFrame:
    """Deal ``vectors`` (``id``, ``label``, ``embedding``) into balls: ``id``, ``ball`` and ``turn``.

    ``turn`` is the angle between a vector and its ball's centre, the vector whose id is
    ``ball``; it is at most half of ``angle``. A candidate for the centre is the first
    vector of a small cell in one of the blocks; the one from the fullest cell is tried.
    """
    rotation = _rotation(width)
    factors = np.random.default_rng(65).integers(1, 1 << 62, width)

    @F.arrow_udf("array<long>")
    def cells(column: pa.Array) -> pa.Array:
        place = np.floor(_unit(column, width) @ rotation / _GRAIN).astype(np.int64) * factors
        keys = place.reshape(len(place), -1, _BLOCK).sum(2) + np.arange(width // _BLOCK)
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), width // _BLOCK).cast(pa.list_(pa.int64()))

    spots = vectors.select("id", "label", F.explode(cells(F.col("embedding"))).alias("cell"))
    full = spots.groupBy("label", "cell").agg(F.min("id").alias("ball"), F.count("*").alias("size")).where("size > 1")
    tried = spots.join(full, ["label", "cell"]).groupBy("id").agg(F.max_by("ball", F.struct("size", -F.col("ball"))).alias("ball"))
    centre = vectors.select(F.col("id").alias("ball"), F.col("embedding").alias("centre"))
    turn = _angle(cosine_of(F.col("embedding"), F.col("centre"), width))
    found = tried.where("id <> ball").join(vectors, "id").join(centre, "ball").select("id", "ball", turn.alias("turn")).where(F.col("turn") <= angle / 2 - _MARGIN)
    return vectors.select("id").join(found, "id", "left").select("id", F.coalesce("ball", "id").alias("ball"), F.coalesce("turn", F.lit(0.0)).alias("turn"))


def _squares(a: str, b: str, columns: tuple[str, str]) -> Column:
    """The squared distance of eight coordinates that are packed into two longs."""
    total = F.lit(0).cast("long")
    for name in columns:
        for at in range(48, -1, -16):
            left, right = (F.shiftright(F.shiftleft(F.col(f"{side}.{name}"), at), 48) for side in (a, b))
            total = total + (left - right) * (left - right)
    return total


def near_balls(balls: DataFrame, angle: float, width: int) -> DataFrame:
    """Pairs ``a``, ``b`` of ``balls`` (``ball``, ``label``, ``embedding``, ``reach``) that may hold linked vectors.

    Every pair of a label whose centres are within ``angle`` and both reaches is found,
    and few others. Of a pair, ``a`` has the larger reach, or the larger number where
    they are equal. A label with more balls is divided into more orthants.
    """
    rotation, blocks = _rotation(width), width // _BLOCK
    splits = F.least(F.lit(_BLOCK), F.greatest(F.lit(0), F.ceil(F.log2(F.col("count") / 1000)))).cast("int")
    sized = balls.join(balls.groupBy("label").count().select("label", splits.alias("splits")), "label").select("ball", "label", "embedding", "reach", "splits")
    flips = (np.arange(1 << _BLOCK)[:, None] >> np.arange(_BLOCK)) & 1
    schema = "label long, place int, ball long, reach double, x0 long, x1 long, y0 long, y1 long, near long, both long"

    def place(seek: bool) -> DataFrame:
        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, len(whole), 1000):
                    batch = whole.slice(at, 1000)
                    x = _unit(batch["embedding"], width) @ rotation
                    packed = np.floor(x / _STEP).astype("<i2").view("<i8").reshape(len(x), blocks, 2)
                    reach, bits = batch["reach"].to_numpy(), batch["splits"].to_numpy()
                    budget = 2 - 2 * np.cos(np.minimum(np.pi, angle + 2 * reach + _MARGIN))
                    near, both = ((np.sqrt(budget * d / width) / _STEP + np.sqrt(d) + 1) ** 2 for d in (_BLOCK, 2 * _BLOCK))
                    for block in range(blocks):
                        own = x[:, block * _BLOCK : (block + 1) * _BLOCK]
                        orthant = ((own >= 0) << np.arange(_BLOCK)).sum(1) & ((1 << bits) - 1)
                        row, flip = np.arange(len(own)), 0
                        if seek:
                            reached = own**2 @ flips.T <= (budget * _BLOCK / width + _MARGIN)[:, None]
                            row, flip = np.nonzero(reached & (np.arange(1 << _BLOCK) < (1 << bits)[:, None]))
                        after = (block + 1) % blocks
                        yield pa.RecordBatch.from_arrays([
                            batch["label"].take(pa.array(row)), pa.array((orthant[row] ^ flip) * blocks + block, pa.int32()), batch["ball"].take(pa.array(row)), pa.array(reach[row]),
                            *(pa.array(packed[row, part, half]) for part in (block, after) for half in (0, 1)),
                            pa.array(near[row].astype(np.int64)), pa.array(both[row].astype(np.int64)),
                        ], names)

        names = [part.split()[0] for part in schema.split(", ")]
        return sized.withColumn("label", F.col("label").cast("long")).mapInArrow(placed, schema)

    a, b = place(True).alias("a"), place(False).drop("near", "both").alias("b")
    first = (F.col("a.reach") > F.col("b.reach")) | ((F.col("a.reach") == F.col("b.reach")) & (F.col("a.ball") > F.col("b.ball")))
    block = _squares("a", "b", ("x0", "x1"))
    meets = (F.col("a.label") == F.col("b.label")) & (F.col("a.place") == F.col("b.place")) & first
    meets = meets & (block <= F.col("a.near")) & (block + _squares("a", "b", ("y0", "y1")) <= F.col("a.both"))
    return a.join(b, meets).select(F.col("a.ball").alias("a"), F.col("b.ball").alias("b")).distinct()


def link(rows: DataFrame, *, cosine: float = 0.93, width: int = 64) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector in ``rows`` (``vec_id``, ``embedding``, ``label``).

    Vectors are linked if they have the same label and a cosine of at least ``cosine``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest
    id that links lead to, and the vector with that id is ``kept``. Vectors that are null,
    zero, of another width or hold a null, NaN or infinite component link with nothing,
    nor do those without a label. Rows that repeat an id count as one vector, the one with
    the largest label and vector; rows without an id are left out.
    """
    shared_dir(rows.sparkSession)
    angle = float(np.arccos(cosine))
    every = rows.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("r")).select("vec_id", "r.label", "r.embedding").checkpoint()
    sound = every.where(F.col("label").isNotNull() & usable(F.col("embedding"), width, np.finfo(float).max) & F.exists("embedding", lambda x: x != 0))
    vectors = sound.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")).checkpoint()
    dealt = gather(vectors.drop("n"), angle, width).join(vectors.select("id", "n"), "id").checkpoint()

    # A ball with a single member is centred on it, whatever centre it was dealt to.
    grouped = dealt.groupBy("ball").agg(F.sum("n").alias("weight"), F.max("turn").alias("reach"), F.count("*").alias("members"), F.min("id").alias("only"))
    alone = F.col("members") == 1
    grouped = grouped.select("ball", "weight", F.when(alone, 0.0).otherwise(F.col("reach")).alias("reach"), F.when(alone, F.col("only")).otherwise(F.col("ball")).alias("id"))
    balls = grouped.join(vectors.drop("n"), "id").withColumnRenamed("id", "centre").checkpoint()

    side = lambda name: balls.select(*[F.col(c).alias(f"{name}_{c}" if c != "ball" else name) for c in ("ball", "centre", "weight", "reach", "embedding")])
    pairs = near_balls(balls, angle, width).join(side("a"), "a").join(side("b"), "b")
    pairs = pairs.withColumn("cosine", cosine_of(F.col("a_embedding"), F.col("b_embedding"), width)).drop("a_embedding", "b_embedding")
    pairs = _decided(pairs, F.col("a_reach") + F.col("b_reach"), cosine, angle).where("linked IS NULL OR linked").checkpoint()
    turned = pairs.select(*[F.col({"a": "b", "b": "a"}.get(c[0], c[0]) + c[1:]).alias(c) if c[:2] in ("a", "b", "a_", "b_") else F.col(c) for c in pairs.columns])
    both = pairs.unionByName(turned)

    # Where the centres do not decide, each member of one ball meets the other's centre, then its members.
    member = dealt.join(vectors.select("id", "embedding"), "id")
    centre = balls.select(F.col("ball").alias("b"), F.col("embedding").alias("other"))
    single = both.where("linked IS NULL").select("a", "b", "b_centre", "b_weight", "b_reach").join(member.select(F.col("ball").alias("a"), "id", "embedding"), "a").join(centre, "b")
    single = _decided(single.withColumn("cosine", cosine_of(F.col("embedding"), F.col("other"), width)), F.col("b_reach"), cosine, angle).where("linked IS NULL OR linked")
    one_by_one = single.where("linked IS NULL").select("id", "embedding", F.col("b").alias("ball")).join(member.select("ball", F.col("id").alias("v"), F.col("n"), F.col("embedding").alias("other")), "ball")
    one_by_one = one_by_one.where(cosine_of(F.col("embedding"), F.col("other"), width) >= cosine)
    found = single.where("linked").select("id", F.col("b_centre").alias("v"), F.col("b_weight").alias("n")).unionByName(one_by_one.select("id", "v", "n")).checkpoint()

    edges = dealt.select(F.col("id").alias("u"), F.col("ball").alias("v")).union(pairs.where("linked").select("a_centre", "b_centre")).union(found.select("id", "v"))
    of_ball = both.where("linked").groupBy(F.col("a").alias("ball")).agg(F.sum("b_weight").alias("more"))
    of_one = found.groupBy("id").agg(F.sum("n").alias("own"))
    counted = dealt.join(balls.select("ball", "weight"), "ball").join(of_ball, "ball", "left").join(of_one, "id", "left").join(connect(edges).withColumnRenamed("node", "id"), "id", "left")
    links = F.col("weight") - 1 + F.coalesce("more", F.lit(0)) + F.coalesce("own", F.lit(0))
    counted = counted.select("id", links.alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    copies = sound.join(vectors, ["label", "embedding"]).select("vec_id", "id").join(counted, "id").drop("id")
    result = every.select("vec_id").join(copies, "vec_id", "left")
    result = result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _decided(pairs: DataFrame, reach: Column, cosine: float, angle: float) -> DataFrame:
    """Add ``linked``: whether all of what lies within ``reach`` is linked, nothing, or (null) perhaps a part."""
    between = _angle(F.col("cosine"))
    some = F.when(between + reach <= angle - _MARGIN, True).when(between - reach > angle + _MARGIN, False)
    return pairs.withColumn("linked", F.when(reach == 0, F.col("cosine") >= cosine).otherwise(some))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The links and the near-duplicate group of every embedding."""
    return link(table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
