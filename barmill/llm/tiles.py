"""Partition a large group's pairwise comparisons into tiles that each fit in one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_COLUMNS = ("tile_row", "tile_column")


def into_tiles(members: DataFrame, piece: Column, partners: Column) -> DataFrame:
    """Replicate each row to the tiles that pair block ``piece`` with blocks 0 to ``partners - 1``.

    Adds ``piece`` and the two ``TILE_COLUMNS``, which hold the lower and the higher block index.
    """
    partner_block = F.explode(F.sequence(F.lit(0), partners - 1))
    tile_coords = F.least("piece", "_partner"), F.greatest("piece", "_partner")
    return (
        members.withColumn("piece", piece)
        .withColumn("_partner", partner_block)
        .withColumns(dict(zip(TILE_COLUMNS, tile_coords)))
        .drop("_partner")
    )
