"""Map data: newest trips of a market, trip-start density grid, busiest cells and hot-spot clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions.predicates import ANY, matches
from ridepulse.operators.relational import null_safe_join, top_n_with_ties
from ridepulse.plans.cleaning import CLEAN_TABLES_SQL

METRES_PER_DEGREE = 111320.0


def recent_trips_map(
    trips: DataFrame,
    market: str | None = ANY,
    coupon: str | None = ANY,
    trip_type: str | None = ANY,
    n: int | None = 10000,
) -> DataFrame:
    """A market's newest ``n`` trips (ties at the cutoff kept), then filtered by coupon
    and payment type. The cap comes before the coupon and type filters, as on the map;
    ``n=None`` removes it."""
    rows = trips.where(matches("market", market)).select(
        "order_id", "trip_time", "startlat", "startlng", "trip_payment_type", "coupon_name"
    )
    hour = F.col("trip_time").cast("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour("trip_time"))
    newest = top_n_with_ties(rows, n, "trip_time", bucket=hour)
    return newest.where(matches("coupon_name", coupon) & matches("trip_payment_type", trip_type))


def grid_cells(lat: Column, lng: Column, size: float = 25.0) -> tuple[Column, Column]:
    """(row, col) of a ``size``-metre grid cell; columns shrink with the cosine of the
    cell row's centre latitude so cells stay roughly square."""
    row = F.floor(lat * METRES_PER_DEGREE / size)
    centre = (row + F.lit(0.5)) * size / METRES_PER_DEGREE
    col = F.floor(lng * METRES_PER_DEGREE * F.cos(F.radians(centre)) / size)
    return row.cast("bigint"), col.cast("bigint")


def trip_density(trips: DataFrame, size: float = 25.0) -> DataFrame:
    """Trip starts per grid cell, over all markets."""
    rows = trips.where(F.col("startlat").isNotNull() & F.col("startlng").isNotNull())
    r, c = grid_cells(F.col("startlat"), F.col("startlng"), size)
    return rows.groupBy(r.alias("cell_row"), c.alias("cell_col")).agg(F.count(F.lit(1)).alias("trips"))


def top_start_cells(trips: DataFrame, n: int = 10, size: float = 25.0) -> DataFrame:
    """The busiest cells of each market: those with at least the n-th greatest count
    (ties kept). The ranking window runs over per-cell counts of one market, which
    the geography bounds, not over trips."""
    rows = trips.where(F.col("startlat").isNotNull() & F.col("startlng").isNotNull())
    r, c = grid_cells(F.col("startlat"), F.col("startlng"), size)
    cells = rows.groupBy("market", r.alias("cell_row"), c.alias("cell_col")).agg(F.count(F.lit(1)).alias("trips"))
    ranked = cells.withColumn("rank", F.rank().over(Window.partitionBy("market").orderBy(F.desc("trips"))))
    return ranked.where(F.col("rank") <= n).select("market", "cell_row", "cell_col", "trips", F.col("rank").cast("int"))


def _nearby(cells: DataFrame, reach: int) -> DataFrame:
    """Each cell once for every cell of the square ``reach`` cells around it, whose place is ``at_row``, ``at_col``."""
    steps = F.sequence(F.lit(-reach), F.lit(reach))
    spread = cells.withColumn("_down", F.explode(steps)).withColumn("_right", F.explode(steps))
    return spread.select(
        "market", "band", (F.col("row") + F.col("_down")).alias("at_row"), (F.col("col") + F.col("_right")).alias("at_col"),
        (F.col("_down") ** 2 + F.col("_right") ** 2).alias("apart"), F.struct("trips", "row", "col").alias("cell"),
    )


def start_point_clusters(trips: DataFrame, size: float = 100.0, spacing: int = 3, reach: int = 4) -> DataFrame:
    """Hot spots of trip starts per market, to place bikes and parking.

    Trips are counted per ``size``-metre cell. A cell busier than all others up to ``spacing``
    cells away is the heart of a hot spot, and cells up to ``reach`` cells away belong to the
    nearest one. Cells far from every heart form areas of ``reach`` by ``reach`` cells. So a
    hot spot never outgrows a walk to a bike, their number follows the area that is ridden in,
    and every trip with a place counts once, in a market or outside all.

    One row per hot spot: its number in the market (1 is the busiest), centre, trips, cells, and the
    root mean square distance of its cells' trips from the centre in metres. The steps after the
    first count run over cells, which geography bounds.
    """
    lat, lng = F.col("startlat"), F.col("startlng")
    # Cells of one degree of latitude share a width in degrees, so that their columns line up.
    band = F.floor(lat)
    east = lng * METRES_PER_DEGREE * F.cos(F.radians(band + F.lit(0.5)))
    cells = (
        trips.where(lat.isNotNull() & lng.isNotNull() & ~((lat == 0) & (lng == 0)))
        .groupBy(
            "market", band.alias("band"), F.floor(lat * METRES_PER_DEGREE / size).alias("row"), F.floor(east / size).alias("col")
        )
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("startlat").alias("lat"), F.avg("startlng").alias("lng"))
    )
    place = ["market", "band", "at_row", "at_col"]
    busiest = _nearby(cells, spacing).groupBy(*place).agg(F.max("cell").alias("top"))
    hearts = busiest.where((F.col("top.row") == F.col("at_row")) & (F.col("top.col") == F.col("at_col")))
    nearest = (
        _nearby(hearts.select("market", "band", "top.*"), reach)
        .groupBy(*place)
        .agg(F.max_by("cell", F.struct(-F.col("apart"), "cell")).alias("heart"))
        .withColumnsRenamed({"at_row": "row", "at_col": "col"})
    )
    placed = null_safe_join(cells, nearest, ["market", "band", "row", "col"], "left")
    far = F.col("heart").isNull()
    spot = ["market", "band", "far", "spot_row", "spot_col"]
    placed = placed.withColumns(
        {
            "far": far,
            "spot_row": F.when(far, F.floor(F.col("row") / reach)).otherwise(F.col("heart.row")),
            "spot_col": F.when(far, F.floor(F.col("col") / reach)).otherwise(F.col("heart.col")),
        }
    )
    # Offsets from a corner of the hot spot stay small, so that their squares keep their digits.
    scale = F.when(F.col("far"), F.lit(size * reach)).otherwise(F.lit(size))
    north = F.col("lat") * METRES_PER_DEGREE - F.col("spot_row") * scale
    east = F.col("lng") * METRES_PER_DEGREE * F.cos(F.radians(F.col("band") + F.lit(0.5))) - F.col("spot_col") * scale
    n = F.sum("trips")

    def mean(c: Column) -> Column:
        return F.sum(c * F.col("trips")) / n

    spread = mean(north * north + east * east) - mean(north) ** 2 - mean(east) ** 2
    spots = placed.groupBy(*spot).agg(
        mean(F.col("lat")).alias("center_lat"), mean(F.col("lng")).alias("center_lng"), n.alias("trips"),
        F.count(F.lit(1)).alias("cells"), F.sqrt(F.greatest(spread, F.lit(0.0))).alias("radius_m"),
    )
    busiest_first = Window.partitionBy("market").orderBy(F.desc("trips"), *spot[1:])
    return spots.select(
        "market", F.row_number().over(busiest_first).alias("cluster_id"), "center_lat", "center_lng", "trips", "cells", "radius_m"
    )


TRIP_DENSITY_SQL = "WITH " + CLEAN_TABLES_SQL + """,
cells AS (
  SELECT CAST(floor(startlat * 111320.0 / 25.0) AS BIGINT) AS cell_row, startlng FROM trips
  WHERE startlat IS NOT NULL AND startlng IS NOT NULL
)
SELECT cell_row,
  CAST(floor(startlng * 111320.0 * cos(radians((cell_row + 0.5) * 25.0 / 111320.0)) / 25.0) AS BIGINT) AS cell_col,
  count(*) AS trips
FROM cells GROUP BY ALL"""

TOP_START_CELLS_SQL = "WITH " + CLEAN_TABLES_SQL + """,
pts AS (
  SELECT market, CAST(floor(startlat * 111320.0 / 25.0) AS BIGINT) AS cell_row, startlng FROM trips
  WHERE startlat IS NOT NULL AND startlng IS NOT NULL
),
cells AS (
  SELECT market, cell_row,
    CAST(floor(startlng * 111320.0 * cos(radians((cell_row + 0.5) * 25.0 / 111320.0)) / 25.0) AS BIGINT) AS cell_col,
    count(*) AS trips
  FROM pts GROUP BY ALL
),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY market ORDER BY trips DESC) AS INTEGER) AS rank FROM cells)
SELECT market, cell_row, cell_col, trips, rank FROM ranked WHERE rank <= 10"""

RECENT_TRIPS_MAP_SQL = "WITH " + CLEAN_TABLES_SQL + """,
scoped AS (SELECT * FROM trips WHERE market IS NOT NULL AND trip_time IS NOT NULL),
cutoff AS (SELECT min(trip_time) AS c FROM (SELECT trip_time FROM scoped ORDER BY trip_time DESC LIMIT 10000))
SELECT order_id, trip_time, startlat, startlng, trip_payment_type, coupon_name
FROM scoped WHERE trip_time >= (SELECT c FROM cutoff) AND coupon_name IS NOT NULL"""
