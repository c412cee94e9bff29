"""Find the k nearest sites, or summarise all sites within a radius, for a large number of positions.

Both operators use the triangle inequality to precompute as much as possible per occupied grid cell,
then compute distances from each position only to the few remaining candidate sites. Sites have
``site_latitude`` and ``site_longitude``; results are exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.columns import with_columns_evaluated_once, present
from milepost.functions.geo import (
    DEFAULT_POINT,
    Point,
    cell_centre,
    grid_cell_columns,
    cell_radius_km,
    distance_km,
    is_within_distance,
    unit_vector,
)
from milepost.operators.lookup import join_lookup, join_stored_lookup
from milepost.operators.proximity import join_within_radius
from milepost.sources.scratch import make_scratch_path, materialize
from milepost.sources.versioned import VersionedTable

SITE = Point("site_latitude", "site_longitude")
SITES_PER_PAGE = 1024

_CELL_KEYS = ["cell_y", "cell_x"]
# Grid resolutions, in cells per degree.
_SEARCH_GRID = 32
_SUMMARY_GRID = 128
# The last radius covers the entire globe.
_SEARCH_RADII_KM = (50, 400, 3200, 25_600)


def join_nearest_sites(
    df: DataFrame,
    row_id: str,
    sites: DataFrame,
    site_id: str,
    kind_col: str,
    k: int,
    cache: VersionedTable | None = None,
) -> DataFrame:
    """Join each row to its ``k`` nearest sites matching on ``kind_col``, adding ``distance_km`` and ``rank_no``.

    Distance is unbounded, and ties are broken by the lowest ``site_id``. Each cell's candidates are
    stored in the ``cache`` table, so later calls with the same sites search only new cells.
    """
    spark = df.sparkSession
    keys = [kind_col, *_CELL_KEYS]
    df = df.select("*", *grid_cell_columns(_SEARCH_GRID)).where(present(kind_col))
    cache = cache or VersionedTable(spark, make_scratch_path(spark, "candidates"))
    cells = df.select(keys).distinct()
    is_new_cache = cache.last_version() is None
    cells = materialize(
        cells if is_new_cache else cells.join(cache.read(), keys, "anti")
    )
    if is_new_cache or not cells.isEmpty():
        cache.write(
            cache.next_version(),
            cells.join(_find_candidate_sites(cells, sites, kind_col, k), keys, "left"),
        )
    candidates = cache.read().where(present(site_id))
    return (
        join_lookup(df, candidates, [kind_col, *_CELL_KEYS])
        .withColumn("distance_km", distance_km(DEFAULT_POINT, SITE))
        .withColumn(
            "rank_no",
            F.row_number().over(
                Window.partitionBy(row_id).orderBy("distance_km", site_id)
            ),
        )
        .where(F.col("rank_no") <= k)
        .drop(*_CELL_KEYS)
    )


def _find_candidate_sites(
    cells: DataFrame, sites: DataFrame, kind_col: str, k: int
) -> DataFrame:
    """Find the sites that could be among the ``k`` nearest to any point in each cell, using an expanding search radius.

    If the k-th nearest site is at distance d from the centre of a cell of radius r, no site beyond
    d + 2r can qualify. A cell is resolved by the first search radius that covers this bound.
    """
    keys, candidate_dfs = [kind_col, *_CELL_KEYS], []
    points = sites.select(
        F.struct("*").alias("_site"),
        *(F.col(site_col).alias(name) for site_col, name in zip(SITE, DEFAULT_POINT)),
    )
    by_distance = Window.partitionBy(keys).orderBy("distance_km")
    cell_window = by_distance.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_distance = F.nth_value("distance_km", k).over(cell_window) + 2 * cell_radius_km(
        _SEARCH_GRID
    )
    same_kind = F.col("_site")[kind_col] == F.col(kind_col)
    for radius_km in _SEARCH_RADII_KM:
        pairs = join_within_radius(
            points, cells, cell_centre(_SEARCH_GRID), radius_km, only_if=same_kind
        )
        pairs = pairs.withColumn(
            "_limit", F.coalesce(max_distance, F.lit(_SEARCH_RADII_KM[-1]))
        )
        resolved = pairs.where(F.col("_limit").between(F.col("distance_km"), radius_km))
        candidate_dfs.append(materialize(resolved.select(*_CELL_KEYS, "_site.*")))
        cells = materialize(cells.join(candidate_dfs[-1], keys, "anti"))
        if cells.isEmpty():
            break
    return reduce(DataFrame.union, candidate_dfs)


def summarise_sites_within(
    df: DataFrame,
    sites: DataFrame,
    kind_col: str,
    radius_km: float,
    page_size: int = SITES_PER_PAGE,
) -> DataFrame:
    """Return the rows with a site within the radius, adding the ``sites`` count, sorted ``kinds`` and ``nearest_km``.

    Input rows must be distinct. Each is joined to its cell's pages of up to ``page_size`` sites,
    which avoids shuffling row-site pairs and bounds array sizes regardless of site density.
    """
    columns = df.columns
    path = make_scratch_path(df.sparkSession, "pages")
    df = df.select("*", *grid_cell_columns(_SUMMARY_GRID))
    cells = materialize(df.select(_CELL_KEYS).distinct())
    pages = materialize(
        _build_site_pages(cells, sites, kind_col, radius_km, page_size), path
    )
    joined = with_columns_evaluated_once(
        join_stored_lookup(df, pages, path, _CELL_KEYS), {"_place": unit_vector()}
    )
    boundary_matches = F.filter(
        "_rim", lambda site: is_within_distance(site, F.col("_place"), radius_km)
    )
    distances = F.transform(
        "_closest", lambda site: distance_km(DEFAULT_POINT, Point.of(site))
    )
    summaries = with_columns_evaluated_once(
        joined, {"_rim_kinds": boundary_matches["kind"]}
    ).select(
        *columns,
        (F.col("_sure") + F.size("_rim_kinds")).alias("sites"),
        F.array_union("_sure_kinds", "_rim_kinds").alias("kinds"),
        F.array_min(distances).alias("nearest_km"),
    )
    if not pages.where("_page > 0").isEmpty():
        summaries = summaries.groupBy(columns).agg(
            F.sum("sites").alias("sites"),
            F.array_distinct(F.flatten(F.collect_set("kinds"))).alias("kinds"),
            F.min("nearest_km").alias("nearest_km"),
        )
    return summaries.where("sites > 0").select(
        *columns,
        F.col("sites").cast("int"),
        F.sort_array("kinds").alias("kinds"),
        "nearest_km",
    )


def _build_site_pages(
    cells: DataFrame, sites: DataFrame, kind_col: str, radius_km: float, page_size: int
) -> DataFrame:
    """Return one row per cell and ``_page``, pre-aggregating the sites within the radius of every point in the cell.

    Two arrays hold the sites that need per-row distance checks: ``_rim`` has boundary sites that may
    or may not be within the radius, and ``_closest`` has the candidates for the nearest site.
    """
    margin_km = cell_radius_km(_SUMMARY_GRID)
    points = sites.select(kind_col, *SITE).toDF(kind_col, *DEFAULT_POINT)
    pairs = join_within_radius(
        points, cells, cell_centre(_SUMMARY_GRID), radius_km + margin_km
    )
    distance = F.col("distance_km")
    always_in_radius = distance <= radius_km - margin_km
    cell_window = Window.partitionBy(_CELL_KEYS)
    # A cell's rows are contiguous after the window, so this numbers them without another sort.
    site_index = F.monotonically_increasing_id() % F.col("_around")
    return (
        pairs.withColumns(
            {
                "_least_km": F.min(distance).over(cell_window),
                "_around": F.count("*").over(cell_window),
            }
        )
        .withColumn("_page", F.floor(site_index / page_size))
        .groupBy(*_CELL_KEYS, "_page")
        .agg(
            F.count_if(always_in_radius).alias("_sure"),
            F.collect_set(F.when(always_in_radius, F.col(kind_col))).alias(
                "_sure_kinds"
            ),
            F.collect_list(
                F.when(
                    ~always_in_radius, unit_vector().withField("kind", F.col(kind_col))
                )
            ).alias("_rim"),
            F.collect_set(
                F.when(
                    distance <= F.col("_least_km") + 2 * margin_km,
                    F.struct(*DEFAULT_POINT),
                )
            ).alias("_closest"),
        )
    )
