"""Grid-partitioned proximity join.

A box or radius predicate between two point sets has no equality key, so
Catalyst would plan a Cartesian product or a broadcast nested-loop join. The
grid join gives it one: the plane is cut into cells of `cell_deg` degrees,
each row of the `probe` side sits in exactly one cell, and each row of the
`build` side is replicated into every cell its search window touches (about
3 x 3 cells when the cell size equals the window half-width). An equi-join on
the cell id then meets every qualifying pair exactly once, in the probe row's
cell, and the exact predicate runs as a residual filter.

The join is a plain shuffle (or broadcast, at AQE's discretion) hash join on
the cell, so it scales with the number of candidate pairs, not with the
product of the two inputs. A dense cell becomes a skewed partition that AQE's
skew-join rule splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuescope.operators.joins import join_tasks

#: What a cell join deals its pairs out by when `share_by` is given.
CELL = ["_cy", "_cx", "_share"]

_EPS = 1e-9


def _cell(v: Column, cell_deg: float) -> Column:
    return F.floor(v / F.lit(cell_deg)).cast("long")


def grid_pairs(
    probe: DataFrame,
    build: DataFrame,
    *,
    probe_lat: str,
    probe_lng: str,
    build_lat: str,
    build_lng: str,
    lat_half_deg: float | Column,
    lng_half_deg: float | Column,
    cell_deg: float | None = None,
    share_by: str | None = None,
) -> DataFrame:
    """Candidate pairs whose |lat diff| <= lat_half_deg and |lng diff| <= lng_half_deg
    (a superset check; callers apply their exact box or distance filter).

    Either half-width may be a Column over the build side (a per-row search
    radius, or a window widened by 1/cos(latitude) for true-radius searches);
    `cell_deg` is then required. Rows with a NULL coordinate on
    either side never pair. Column names of the two inputs must not clash.

    `share_by` names a key of the probe side. All pairs of a key then arise in one
    task and keep the columns `CELL`: a window or an aggregate over those and the
    key needs no shuffle of the pairs. Crowded cells are dealt out in shares."""
    g = float(cell_deg if cell_deg is not None else lat_half_deg)
    lng_half = lng_half_deg if isinstance(lng_half_deg, Column) else F.lit(float(lng_half_deg))
    lat_half = lat_half_deg if isinstance(lat_half_deg, Column) else F.lit(float(lat_half_deg))
    blat, blng = F.col(build_lat), F.col(build_lng)
    widen = F.lit(1.0 + _EPS)
    b = build.filter(blat.isNotNull() & blng.isNotNull())
    b = b.withColumn("_cy", F.explode(F.sequence(_cell(blat - lat_half * widen, g), _cell(blat + lat_half * widen, g))))
    b = b.withColumn("_cx", F.explode(F.sequence(_cell(blng - lng_half * widen, g), _cell(blng + lng_half * widen, g))))
    p = probe.filter(F.col(probe_lat).isNotNull() & F.col(probe_lng).isNotNull())
    p = p.withColumn("_cy", _cell(F.col(probe_lat), g)).withColumn("_cx", _cell(F.col(probe_lng), g))
    if share_by is None:
        return p.join(b, ["_cy", "_cx"], "inner").drop("_cy", "_cx")
    tasks, n = join_tasks(p)
    shares = n // 20000 + 1
    p = p.withColumn("_share", F.pmod(F.xxhash64(share_by), F.lit(shares)).cast("int"))
    b = b.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    return p.repartition(tasks, *CELL).join(b.repartition(tasks, *CELL), CELL)


def strict_box(lat1: Column, lng1: Column, lat2: Column, lng2: Column, half_deg: float) -> Column:
    return (F.abs(lat1 - lat2) < F.lit(half_deg)) & (F.abs(lng1 - lng2) < F.lit(half_deg))


def radius_pairs(
    points: DataFrame,
    centres: DataFrame,
    *,
    probe_lat: str,
    probe_lng: str,
    centre_lat: str,
    centre_lng: str,
    radius_m: Column,
    base_cell_m: float = 500.0,
) -> DataFrame:
    """(point, centre) pairs with haversine distance_m <= the centre's own
    radius, for radii that vary per centre row.

    Multi-resolution grid: a centre of radius r uses level L = ceil(log2(r /
    base_cell_m)) with cells of base * 2^L metres (in latitude degrees), so
    it touches about 3 x 3 cells whatever its radius. Each point is placed in
    one cell per level in use (a handful of levels), and the join key is
    (level, cell). Output carries `distance_m`."""
    from venuescope.functions.geo import haversine_m, lat_degrees_col, lng_degrees_for

    base_deg = _deg_of_m(base_cell_m)
    c = centres.filter(F.col(centre_lat).isNotNull() & F.col(centre_lng).isNotNull() & radius_m.isNotNull())
    c = c.withColumn("_r", radius_m.cast("double"))
    c = c.withColumn(
        "_lvl", F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(F.col("_r"), F.lit(1e-9)) / F.lit(base_cell_m)))).cast("int")
    )
    c = c.withColumn("_g", F.lit(base_deg) * F.pow(F.lit(2.0), F.col("_lvl")))
    lat_half = lat_degrees_col(F.col("_r"))
    lng_half = lng_degrees_for(F.col("_r"), F.col(centre_lat))
    clat, clng = F.col(centre_lat), F.col(centre_lng)
    c = c.withColumn("_cy", F.explode(F.sequence(F.floor((clat - lat_half) / F.col("_g")).cast("long"),
                                                  F.floor((clat + lat_half) / F.col("_g")).cast("long"))))
    c = c.withColumn("_cx", F.explode(F.sequence(F.floor((clng - lng_half) / F.col("_g")).cast("long"),
                                                  F.floor((clng + lng_half) / F.col("_g")).cast("long"))))
    # grid levels in use: one per radius doubling, so a handful (< 64 for any double)
    levels = sorted(r[0] for r in c.select("_lvl").distinct().collect())
    p = points.filter(F.col(probe_lat).isNotNull() & F.col(probe_lng).isNotNull())
    p = p.withColumn("_lvl", F.explode(F.array(*[F.lit(int(v)) for v in levels] or [F.lit(None).cast("int")])))
    g = F.lit(base_deg) * F.pow(F.lit(2.0), F.col("_lvl"))
    p = p.withColumn("_cy", F.floor(F.col(probe_lat) / g).cast("long")).withColumn(
        "_cx", F.floor(F.col(probe_lng) / g).cast("long")
    )
    j = p.join(c.drop("_g"), ["_lvl", "_cy", "_cx"]).drop("_lvl", "_cy", "_cx", "_r")
    return j.withColumn("distance_m", haversine_m(F.col(probe_lat), F.col(probe_lng), F.col(centre_lat), F.col(centre_lng)))


def _deg_of_m(m: float) -> float:
    import math

    from venuescope.settings import EARTH_RADIUS_M

    return math.degrees(m / EARTH_RADIUS_M)


def true_radius_pairs(
    probe: DataFrame,
    build: DataFrame,
    *,
    probe_lat: str,
    probe_lng: str,
    build_lat: str,
    build_lng: str,
    radius_m: float,
    share_by: str | None = None,
) -> DataFrame:
    """Candidate pairs for a fixed true radius (any latitude): the build side's
    window is widened in longitude by its latitude. Callers filter on their
    exact distance."""
    from venuescope.functions.geo import lat_degrees_for, lng_degrees_for

    half = lat_degrees_for(radius_m)
    return grid_pairs(
        probe, build, probe_lat=probe_lat, probe_lng=probe_lng, build_lat=build_lat, build_lng=build_lng,
        lat_half_deg=half, lng_half_deg=lng_degrees_for(radius_m, F.col(build_lat)), cell_deg=half, share_by=share_by,
    )


def nearest_k(
    points: DataFrame,
    targets: DataFrame,
    *,
    point_key: str,
    point_lat: str,
    point_lng: str,
    target_lat: str,
    target_lng: str,
    k: int,
    order_tail: list[Column],
    start_m: float = 25.0,
    rank_col: str = "rank",
) -> DataFrame:
    """The k nearest targets (haversine) of every point, without a radius.

    Expanding-ring search: each round joins the still-open points to targets
    within a radius through the grid; a point whose radius holds at least k
    targets is final (nothing outside the radius can be nearer), the others
    go to the next round with four times the radius. The first radius is small, so
    that a point in a crowd of targets meets few of them. Rounds stop when no
    point is open or the radius covers the globe. Output: point columns,
    target columns, `distance_m` and `rank_col` (1..k, ties by `order_tail`)."""
    from venuescope.functions.geo import haversine_m
    from venuescope.operators.dedup import top_k_per_key
    from venuescope.session import checkpoint_dir

    checkpoint_dir(points.sparkSession)
    open_pts = points.filter(F.col(point_lat).isNotNull() & F.col(point_lng).isNotNull())
    done: DataFrame | None = None
    radius = start_m
    while True:
        whole_globe = radius >= 2.1e7
        if whole_globe:
            # every remaining target qualifies: an unkeyed join against the
            # targets, reached only when fewer than k targets exist in range of
            # a point at any distance
            pairs = open_pts.join(targets.filter(F.col(target_lat).isNotNull() & F.col(target_lng).isNotNull()), F.lit(True))
        else:
            pairs = true_radius_pairs(
                open_pts, targets, probe_lat=point_lat, probe_lng=point_lng, build_lat=target_lat,
                build_lng=target_lng, radius_m=radius,
            )
        pairs = pairs.withColumn(
            "distance_m", haversine_m(F.col(point_lat), F.col(point_lng), F.col(target_lat), F.col(target_lng))
        )
        if not whole_globe:
            pairs = pairs.filter(F.col("distance_m") <= radius)
        ranked = top_k_per_key(pairs, [point_key], [F.col("distance_m").asc(), *order_tail], k, rank_col=rank_col)
        ranked = ranked.checkpoint(eager=True)
        if whole_globe:
            final = ranked
        else:
            full = ranked.groupBy(point_key).agg(F.max(rank_col).alias("_m")).filter(F.col("_m") >= k).select(point_key)
            final = ranked.join(full, point_key, "left_semi")
            open_pts = open_pts.join(full, point_key, "left_anti").checkpoint(eager=True)
        done = final if done is None else done.unionByName(final)
        if whole_globe or open_pts.limit(1).count() == 0:
            return done
        radius *= 4.0
