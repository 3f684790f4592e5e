"""Spread documents over the shards of a storage tree by weighted hash draws.

A tree has regions, racks in each region and shards in each rack.  A document
descends it: at every level each branch draws a number from a hash of the
document's key and the branch's name, scaled by the branch's weight, and the
best draw wins.  A changed weight therefore moves documents only into or out of
the branch that it belongs to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortiekit.llm.columns import let, text_of
from sortiekit.workspace import Workspace

ROWS_PER_CELL = 50_000
"""Rows that are numbered together within a shard."""


@dataclass(frozen=True)
class Branch:
    """A region, a rack or, without branches of its own, a shard."""

    name: str
    branches: tuple["Branch", ...] = ()
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(b.weight for b in self.branches) if self.branches else self.own_weight


def even_tree(shards: int, shards_per_rack: int = 4, racks_per_region: int = 2) -> Branch:
    """Racks and regions of equal size for shards ``0`` to ``shards - 1``; the last ones may be smaller."""
    def grouped(branches: list[Branch], size: int, level: str) -> list[Branch]:
        return [Branch(f"{level} {i // size}", tuple(branches[i : i + size])) for i in range(0, len(branches), size)]

    racks = grouped([Branch(str(i)) for i in range(shards)], shards_per_rack, "rack")
    return Branch("all", tuple(grouped(racks, racks_per_region, "region")))


def with_new_shard(tree: Branch, name: str, weight: float = 1.0) -> Branch:
    """The tree with one more shard, in a region of its own: documents move only into it."""
    region = Branch(f"region of {name}", (Branch(f"rack of {name}", (Branch(name, own_weight=weight),)),))
    return Branch(tree.name, (*tree.branches, region))


def shard_of(key: Column, tree: Branch) -> Column:
    """Name of the shard that the tree gives to a key."""
    if not tree.branches:
        return F.lit(tree.name)
    if len(tree.branches) == 1:
        return shard_of(key, tree.branches[0])
    # an exponential draw for each branch: the smallest falls to each in proportion to its weight
    draws = [F.struct((-F.log((F.shiftrightunsigned(F.xxhash64(key, F.lit(b.name)), 11) + 0.5) / 2.0**53) / b.weight).alias("draw"),
                      F.lit(i).alias("branch")) for i, b in enumerate(tree.branches)]

    def descend(winner: Column) -> Column:
        chosen = F.when(winner == 0, shard_of(key, tree.branches[0]))
        for i, branch in enumerate(tree.branches[1:], 1):
            chosen = chosen.when(winner == i, shard_of(key, branch))
        return chosen

    return let(F.array_min(F.array(*draws))["branch"], descend)


def assign_shards(docs: DataFrame, tree: Branch, grown: Branch | None = None,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Give every document a shard and a gapless place (``slot``) in it.

    The key is the id: equal ids, null ones among them, share a shard.  Returns
    one row for each row: ``doc_id``, ``size`` (bytes of the text, plus 16 for
    its record; a null text has none), ``text_crc32``, ``shard``, ``slot`` and
    ``grown_shard``, the shard in the tree ``grown`` (null without it).
    """
    work = Workspace(docs.sparkSession, "shards")
    key, text = F.col(id_column).cast("string"), text_of(text_column)
    placed = work.save(docs.select(
        F.col(id_column).alias("doc_id"), (F.octet_length(text) + F.lit(16).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), shard_of(key, tree).alias("shard"),
        (shard_of(key, grown) if grown else F.lit(None).cast("string")).alias("grown_shard")))

    # rows are numbered in cells of bounded size, however many rows a shard or an id has
    cells = max(1, placed.count() // ROWS_PER_CELL)
    placed = placed.withColumn("row", F.monotonically_increasing_id())
    placed = work.save(placed.withColumn("cell", F.pmod(F.xxhash64("row"), F.lit(cells))))
    before = "sum(rows) OVER (PARTITION BY shard ORDER BY cell ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    starts = placed.groupBy("shard", "cell").agg(F.count("*").alias("rows")).select(
        "shard", "cell", F.coalesce(F.expr(before), F.lit(0)).alias("start"))
    place = F.expr("row_number() OVER (PARTITION BY shard, cell ORDER BY row)") - 1
    return placed.withColumn("place", place).join(starts, ["shard", "cell"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"), "grown_shard")
