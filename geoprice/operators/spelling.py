"""Known names that differ from a text by a few characters, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoprice.operators.joins import broadcast_if_small


def nearest_spellings(texts: DataFrame, names: DataFrame, most: int = 2) -> DataFrame:
    """(text, name, distance): for each ``text`` the ``name``s at its smallest edit distance, up to ``most``.

    The distance is the number of characters to insert, delete or replace.  Both inputs hold
    distinct, non-null values.  Each name is cut into ``most + 1`` parts.  That many edits
    leave one part as it was, at most ``most`` characters away from its place, so a text is
    compared only with names that have a part of equal text there.  The number of parts to
    look up does not grow with a text's length.  Texts without so near a name are left out.
    """
    parts = F.sequence(F.lit(0), F.lit(most))
    shifts = F.sequence(F.lit(-most), F.lit(most))
    start = F.floor(F.col("length") * F.col("part") / (most + 1)).cast("int")
    end = F.floor(F.col("length") * (F.col("part") + 1) / (most + 1)).cast("int")

    index = (
        names.select("name", F.length("name").alias("length")).withColumn("part", F.explode(parts))
        .select("name", "length", "part", F.substring("name", start + 1, end - start).alias("piece"))
    )
    wanted = (
        texts.select("text", F.explode(F.transform(shifts, lambda i: F.length("text") + i)).alias("length"))
        .join(F.broadcast(names.select(F.length("name").alias("length")).distinct()), "length", "left_semi")
        .withColumn("part", F.explode(parts)).withColumn("shift", F.explode(shifts))
        .withColumns({"at": start + F.col("shift"), "size": end - start})
        .where((F.col("at") >= 0) & (F.col("at") + F.col("size") <= F.length("text")))
        .select("text", "length", "part", F.substring("text", F.col("at") + 1, F.col("size")).alias("piece"))
        .distinct()
    )
    pairs = wanted.join(broadcast_if_small(index), ["length", "part", "piece"]).select("text", "name").distinct()
    near = pairs.withColumn("distance", F.levenshtein("text", "name", most)).where("distance >= 0")
    order = Window.partitionBy("text").orderBy("distance")
    return near.withColumn("place", F.rank().over(order)).where("place = 1").drop("place")
