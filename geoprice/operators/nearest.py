"""The nearest other places of each place, through a grid around the globe."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_places(places: DataFrame, key: str, k: int = 10, first_reach: float = 0.004) -> DataFrame:
    """(key, neighbour): each place's ``k`` nearest others by great-circle distance, or all if fewer.

    ``places`` has a distinct ``key`` and finite ``lat`` and ``lng`` in degrees; of equally
    distant ones the lower key counts first.  Places are points in space on a globe of
    radius 1, cut into cubes as wide as the reach.  A place is compared with those in its
    own and the 26 cubes around it, which hold every place within reach.  Where these are
    fewer than ``k``, the reach is doubled.  It begins with 0.004, about 25 km.
    """
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    points = places.select(F.col(key).alias("id"), *[v.alias(a) for a, v in axes.items()]).checkpoint()
    left, reach, done = points, first_reach, None
    while True:
        cube = {f"c{a}": F.floor(F.col(a) / reach) for a in axes}
        steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
        asked = left.withColumns(cube)
        for a in cube:
            asked = asked.withColumn("step", F.explode(steps)).withColumn(a, F.col(a) + F.col("step")).drop("step")
        others = points.withColumns(cube).withColumnsRenamed({"id": "neighbour", **{a: f"o{a}" for a in axes}})
        apart = sum((F.pow(F.col(a) - F.col(f"o{a}"), 2) for a in axes), F.lit(0.0))
        pairs = asked.join(others, list(cube)).where("id <> neighbour").select("id", "neighbour", apart.alias("apart")).where(F.col("apart") <= reach * reach)
        order = Window.partitionBy("id").orderBy("apart", "neighbour")
        near = pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).checkpoint()
        whole = reach >= 2  # the globe's width
        full = near.where(F.col("place") == k).select("id")
        found = near if whole else near.join(full, "id", "left_semi")
        done = found if done is None else done.unionByName(found)
        left = left.join(full, "id", "left_anti").checkpoint()
        if whole or left.isEmpty():
            return done.select(F.col("id").alias(key), "neighbour")
        reach = min(2.0, 2 * reach)
