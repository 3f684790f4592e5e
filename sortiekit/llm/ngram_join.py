"""Documents linked by the Jaccard similarity of their word shingles.

The join finds every group of documents that links of at least the asked
similarity hold together.  Its steps:

1. A document becomes the set of its shingle codes.  Equal sets count once from
   here on, so groups of exact copies cost nothing more.
2. From a set of n shingles, at most ``a = n - ceil(share * n)`` miss in a linked
   set.  So linked sets share many of their ``a + a/2 + 1`` smallest codes.  Sets
   that share too few of these with any other set are done: they link with none.
3. Of a remaining set's shared codes, only the rarest are needed to meet each
   linked set, which keeps common passages from bringing unrelated texts together.
   Sets that have such a code in common are searched together, in a family that is
   named after the first set with that code.  A set may be in several families.
4. Inside a family, a T-occurrence search finds the sets that share the required
   number of shingles: short inverted lists are merged, long ones are probed by
   binary search (DivideSkip).  Large families are cut into blocks of bounded
   size, after all members that link with the family's most typical set are
   known to belong together and need no search among themselves.
5. Only links found in this way join documents into groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortiekit.operators.components import connected_components
from sortiekit.llm.words import WordCodes, shingle_set, split_words
from sortiekit.workspace import Workspace

BLOCK_SHINGLES = 2_000_000
"""Most shingles (about) that one block of a family holds; larger families are cut."""

SKIP_COST = 0.01
"""Weight of a binary probe against a merged entry when lists are divided."""

_CODES = WordCodes()


def _required(n, percent: int):
    """Least number of shingles that a set of ``n`` shares with any linked set."""
    return -(-percent * n // 100)


def _sketch_length(n, percent: int):
    missing = n - _required(n, percent)
    return missing + missing // 2 + 1


def _sketch_overlap(n, percent: int):
    """Least number of sketch codes that a set of ``n`` shares with a linked set."""
    least = _required(n, percent)  # the smallest size of a linked set
    return (least - _required(least, percent)) // 2 + 1


def _sets_of(texts: pd.Series, size: int) -> list[np.ndarray]:
    sets = [shingle_set(_CODES.of(split_words(text)), size).view(np.int64) for text in texts]
    _CODES.trim()
    return sets


def _sketches(size: int, percent: int):
    @F.pandas_udf("n_shingles long, node long, overlap int, sketch array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        sets = _sets_of(texts, size)
        return pd.DataFrame({
            "n_shingles": [len(s) for s in sets],
            "node": [_code_of(s) for s in sets],
            "overlap": [_sketch_overlap(len(s), percent) for s in sets],
            "sketch": [s[: _sketch_length(len(s), percent)] for s in sets],
        })

    return sketch


def _code_of(codes: np.ndarray) -> int:
    return int(np.bitwise_xor.reduce(codes, initial=0))


def _whole_sets(size: int):
    @F.pandas_udf("array<long>")
    def whole(texts: pd.Series) -> pd.Series:
        return pd.Series(_sets_of(texts, size))

    return whole


def linked_documents(docs: DataFrame, size: int = 5, percent: int = 80,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Words lie between ASCII white space, with A-Z in lower case.  A text with
    fewer than ``size`` words is one shingle; a null or blank text has none and
    links with nothing, not even another blank one.  Returns one row for each
    input row, repeated and null ids included: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in the group; a document alone has its own)
    and ``text_set`` (equal for texts with equal sets; null without words).
    Other columns of ``docs`` are not read.  Only as many links are looked for as
    hold the groups together, so neither all similar pairs nor their number are known.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "linked-documents")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    texts = texts.withColumn("source", F.struct("doc_id", F.xxhash64("text").alias("text_code")))
    documents = work.save(texts.select("doc_id", "source", _sketches(size, percent)("text").alias("s")).select("doc_id", "source", "s.*"))
    distinct = work.save(documents.where("n_shingles > 0").groupBy("node", "n_shingles", "overlap")
                         .agg(F.min("source").alias("source"), F.first("sketch").alias("sketch")))
    members = work.save(documents.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("text_set")))
    work.drop(documents)
    work.free_shuffles()

    families = _families(distinct, percent, work)
    work.drop(distinct)
    work.free_shuffles()
    links = _links(texts, families, size, percent, work)
    groups = connected_components(links, work)

    labelled = members.join(groups.withColumnRenamed("node", "text_set"), "text_set", "left").withColumn(
        "component", F.coalesce("component", "text_set"))
    smallest = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"), "text_set")


def _families(distinct: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Sets that may link with another: ``node``, ``n_shingles``, ``source``, ``fame``, ``family``, a row for each family."""
    postings = distinct.select("node", F.explode("sketch").alias("code"))
    shared = postings.groupBy("code").agg(F.count("*").alias("sets"), F.min("node").alias("first")).where("sets > 1")
    met = (postings.join(shared, "code").groupBy("node")
           .agg(F.array_sort(F.collect_list(F.struct("sets", "code", "first"))).alias("codes"))
           .join(distinct.drop("sketch"), "node")
           .withColumn("spare", F.size("codes") - F.col("overlap") + 1).where("spare > 0"))
    return work.save(met.select(
        "node", "n_shingles", "source",
        F.aggregate("codes", F.lit(0).cast("long"), lambda total, c: total + c["sets"]).alias("fame"),
        F.explode(F.array_distinct(F.transform(F.slice("codes", 1, F.col("spare")), lambda c: c["first"]))).alias("family")))


def _overlap_share(a: Column, b: Column, percent: int) -> Column:
    both = F.size(F.array_intersect(a, b))
    return both * 100 >= (F.size(a) + F.size(b) - both) * percent


def _links(texts: DataFrame, families: DataFrame, size: int, percent: int, work: Workspace) -> DataFrame:
    """Edges ``a``, ``b`` between linked sets, enough to hold each group together."""
    totals = families.groupBy("family").agg(
        F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"),
        F.max(F.struct("fame", "node")).getField("node").alias("hub")).where("members > 1")
    located = families.join(totals, "family").withColumn("blocks", F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int"))
    chosen = located.groupBy("node").agg(F.first("source").alias("from"), F.collect_list(F.struct("family", "blocks", "hub")).alias("families"))
    sets = work.save(texts.join(chosen, F.col("source").eqNullSafe(F.col("from")))
                     .select("node", "families", _whole_sets(size)("text").alias("codes"))
                     .dropDuplicates(["node"]))

    members = sets.select("node", "codes", F.inline("families"))
    large = members.where("blocks > 1")
    hubs = large.where("node = hub").select("family", F.col("codes").alias("hub_codes"))
    near = work.save(large.where("node != hub").join(hubs, "family")
                     .where(_overlap_share(F.col("codes"), F.col("hub_codes"), percent)).select("family", "node", "hub"))
    settled = near.select("family", "node", F.lit(True).alias("settled"))
    members = members.join(settled, ["family", "node"], "left").withColumn("asks", F.col("settled").isNull())
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    steps = F.sequence(F.lit(0), F.col("blocks") - 1)
    places = F.concat(
        F.transform(steps, lambda i: F.struct(own.alias("held"), i.alias("asked"), F.lit(True).alias("indexed"),
                                              (F.col("asks") & (i == own)).alias("queried"))),
        F.transform(F.filter(steps, lambda i: F.col("asks") & (i != own)), lambda i: F.struct(
            i.alias("held"), own.alias("asked"), F.lit(False).alias("indexed"), F.lit(True).alias("queried"))))
    blocks = members.select("family", "node", "codes", F.explode(places).alias("place")).select("family", "node", "codes", "place.*")
    found = blocks.groupBy("family", "held", "asked").applyInPandas(
        lambda block: _search_block(block, percent), "a long, b long")
    return work.save(found.union(near.select("node", "hub")).distinct())


def _search_block(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the asking and the indexed sets of a block, without those inside known groups."""
    nodes = block["node"].to_numpy()
    sets = [np.asarray(codes) for codes in block["codes"]]
    indexed, queried = block["indexed"].to_numpy(), block["queried"].to_numpy()
    index = InvertedLists(sets, np.flatnonzero(indexed))
    group = np.arange(len(sets))
    links = []
    for query in np.flatnonzero(queried):
        open_members = indexed & (group != group[query])
        if not open_members.any():
            continue
        found = index.search(sets[query], percent, open_members)
        for other in found:
            if group[other] != group[query]:
                group[group == group[other]] = group[query]
                links.append((nodes[query], nodes[other]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


class InvertedLists:
    """For each shingle, the ascending positions of the indexed sets that have it."""

    def __init__(self, sets: list[np.ndarray], positions: np.ndarray):
        self._sizes = np.array([len(s) for s in sets], np.int64)
        codes = np.concatenate([sets[p] for p in positions]) if len(positions) else np.empty(0, np.int64)
        order = np.argsort(codes, kind="stable")
        self._owners = np.repeat(positions, self._sizes[positions])[order]
        self._codes, self._starts = np.unique(codes[order], return_index=True)
        self._ends = np.append(self._starts[1:], len(codes))
        self._longest = int((self._ends - self._starts).max(initial=1))

    def search(self, query: np.ndarray, percent: int, open_members: np.ndarray) -> np.ndarray:
        """Positions of ``open_members`` with a Jaccard similarity of ``percent`` / 100 or more to the query."""
        at = np.searchsorted(self._codes, query)
        at = at[self._codes[np.minimum(at, len(self._codes) - 1)] == query] if len(self._codes) else at[:0]
        needed = _required(len(query), percent)
        if len(at) < needed:
            return np.empty(0, np.int64)
        at = at[np.argsort(self._ends[at] - self._starts[at], kind="stable")]
        # DivideSkip: so many of the longest lists are only probed, never read through
        probed = min(needed - 1, int(needed / (SKIP_COST * np.log2(self._longest + 1) + 1)))
        short, long = at[: len(at) - probed], at[len(at) - probed :]
        merged = np.concatenate([self._owners[self._starts[i] : self._ends[i]] for i in short])
        merged = np.sort(merged[open_members[merged]], kind="stable")  # ascending runs are merged
        found, counts = np.unique(merged, return_counts=True)
        sizes = self._sizes[found]
        likely = (counts >= needed - probed) & (sizes >= needed) & (_required(sizes, percent) <= len(query))
        found, counts = found[likely], counts[likely]
        for rest, i in enumerate(long[::-1]):
            if not len(found):
                break
            owners = self._owners[self._starts[i] : self._ends[i]]
            place = np.searchsorted(owners, found)
            counts = counts + (owners[np.minimum(place, len(owners) - 1)] == found)
            able = counts + (len(long) - rest - 1) >= needed
            found, counts = found[able], counts[able]
        return found[counts * 100 >= percent * (self._sizes[found] + len(query) - counts)]
