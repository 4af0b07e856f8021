"""Deal groups of any size into cells of bounded size, so that all members of a group still meet in pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def grid_cells(members: DataFrame, group: str, member: Column, cell_bytes: int) -> DataFrame:
    """``members`` (with the group's id and a size in ``bytes``) plus cell, i and j.

    Groups that fit share cells. A larger group is cut into blocks of half a
    cell, and there is a cell (i, j) for every pair of its blocks; a member
    then has one row for each cell of its block.
    """
    totals = members.groupBy(group).agg(F.sum("bytes").alias("total"))
    volume = totals.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    blocks = F.when(F.col("total") > cell_bytes, F.ceil(F.col("total") * 2 / cell_bytes)).otherwise(1).cast("int")
    shared = F.pmod(F.xxhash64(group), F.lit(max(1, volume * 2 // cell_bytes)))
    return (members.join(totals.select(group, blocks.alias("blocks")), group)
            .withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("cell", F.when(F.col("blocks") == 1, F.struct(F.lit(0).alias("large"), shared.alias("of")))
                        .otherwise(F.struct(F.lit(1).alias("large"), F.col(group).alias("of"))))
            .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
            .drop("blocks", "block", "other", "bytes"))
