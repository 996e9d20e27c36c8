"""Joins shared by the corpus operators. All handle skew, where one key holds a large share of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.support.frames import union_all
from edgeframe.support.scratch import ScratchTable
from edgeframe.support.settings import get_shuffle_partitions
from edgeframe.support.skew import hot_keys, salted_join

BROADCAST_ROWS_KEY = "spark.edgeframe.broadcastRows"


def _fits_broadcast(table: ScratchTable) -> bool:
    return table.count <= int(
        table.rows.sparkSession.conf.get(BROADCAST_ROWS_KEY, "500000")
    )


def lookup_join(
    df: DataFrame,
    lookup: ScratchTable,
    key: str,
    how: str = "inner",
    skewed: bool = False,
) -> DataFrame:
    """Join ``df`` to a narrow ``lookup`` table with few rows per key.

    The table is broadcast if its row count is at most ``spark.edgeframe.broadcastRows``, which avoids shuffling the
    texts. Otherwise a shuffle join is used, and the hot keys of ``df`` are salted if ``skewed`` is set.
    """
    if _fits_broadcast(lookup):
        return df.join(F.broadcast(lookup.rows), key, how)
    if skewed:
        return salted_join(df, lookup.rows, [key], hot_keys(df, key), how)
    return df.join(lookup.rows, key, how)


def join_texts(requests: ScratchTable, texts: DataFrame, key: str) -> DataFrame:
    """Join a narrow ``requests`` table, with any number of rows per key, to the matching ``texts``.

    Requests are broadcast under the same row limit as in ``lookup_join``. Above it the texts are shuffled, and those
    with hot keys are replicated across salts.
    """
    if _fits_broadcast(requests):
        return texts.join(F.broadcast(requests.rows), key)
    requested_texts = lookup_join(
        texts, ScratchTable(requests.rows.select(key).distinct()), key, "left_semi"
    )
    return salted_join(requests.rows, requested_texts, [key], hot_keys(requests, key))


def block_join(
    probes: DataFrame, members: DataFrame, key: str, block_rows: int
) -> DataFrame:
    """Match each probe with all members that share its key, as rows of two arrays: ``probes`` and ``members``.

    Both sides of a key are hashed into blocks of about ``block_rows`` rows, with one output row per pair of blocks.
    This spreads a hot key over many tasks and lets the caller compare blocks without materializing every row pair.
    """
    sides = {"probes": probes, "members": members}
    side_flags = union_all(
        *(df.select(key, F.lit(1).alias(side)) for side, df in sides.items())
    )
    n_blocks = [F.ceil(F.sum(side) / block_rows).alias(f"n_{side}") for side in sides]
    block_counts = ScratchTable(side_flags.groupBy(key).agg(*n_blocks).dropna())

    def replicate_to_blocks(side: str, other_side: str) -> DataFrame:
        row = F.struct(*(name for name in sides[side].columns if name != key))
        return lookup_join(sides[side], block_counts, key, skewed=True).select(
            key,
            assign_block(row, F.col(f"n_{side}")).alias(f"{side}_block"),
            F.explode(F.sequence(F.lit(0), F.col(f"n_{other_side}") - 1)).alias(
                f"{other_side}_block"
            ),
            row.alias(side),
        )

    replicated = union_all(
        replicate_to_blocks("probes", "members"),
        replicate_to_blocks("members", "probes"),
    )
    block_pairs = collect_blocks(
        replicated, [key, "probes_block", "members_block"], *sides
    )
    return block_pairs.filter((F.size("probes") > 0) & (F.size("members") > 0))


def assign_block(row: Column, n_blocks: Column) -> Column:
    """Hash a row into one of ``n_blocks`` blocks and return the block index."""
    return F.when(n_blocks > 1, F.pmod(F.xxhash64(row), n_blocks)).otherwise(0)


def collect_blocks(df: DataFrame, block_keys: list[str], *columns: str) -> DataFrame:
    """Group by ``block_keys`` and collect each of ``columns`` into an array. Blocks must be bounded in size.

    The partition count is pinned because Spark sizes tasks by bytes, while a block's cost grows faster than its size.
    """
    grouped = df.repartition(
        get_shuffle_partitions(df.sparkSession), *block_keys
    ).groupBy(*block_keys)
    return grouped.agg(*(F.collect_list(name).alias(name) for name in columns)).select(
        *columns
    )
