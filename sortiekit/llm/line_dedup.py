"""Drop the lines that many documents repeat: menus, notices, copied passages.

A line's key is the line without white space at its ends, A-Z in lower case.
``LineRuns`` keeps the keys' document counts as sorted runs in levels: each new
batch of documents is anti-joined with the keys that the runs already hold as
repeated, and adds the rest as a run of its own.  When a level is full, its runs
are merged into one run of the next level, so a key is rewritten once a level
however many batches arrive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortiekit.llm.columns import WHITE_SPACE, let, lower_ascii, text_of
from sortiekit.workspace import Workspace

BATCHES = 4
RUNS_PER_LEVEL = 3
STATE = "state long, level int, run string"


class LineRuns:
    """Line keys seen so far, each with the number of documents that have it.

    With ``folder``, the runs last: a later job that names the folder goes on with
    them.  A small table there lists the runs of each state, and a batch counts
    once its state is listed, so a job that fails midway can add it again.  One
    job at a time may add.
    """

    def __init__(self, spark: SparkSession, min_documents: int, runs_per_level: int = RUNS_PER_LEVEL, folder: str | None = None):
        self._spark, self._work = spark, Workspace(spark, "line-runs", folder)
        self._min_documents, self._runs_per_level = min_documents, runs_per_level
        self._levels: list[list[DataFrame]] = [[]]
        self._opened: dict[int, tuple[DataFrame, str]] = {}
        self._states, self._state = f"{folder}/states" if folder else None, 0
        if folder and self._exists(self._states):
            self._open(folder)

    def add(self, keys: DataFrame) -> None:
        """Add a batch: one row ``key`` for each line key of each document."""
        settled = [run.where(F.col("documents") >= self._min_documents).select("key") for run in self._runs()]
        for known in settled:
            keys = keys.join(known, "key", "left_anti")
        merged = self._store(0, keys.groupBy("key").agg(F.count("*").alias("documents")))
        if self._states:
            self._list_runs()
        self._work.drop(*[run for run in merged if id(run) not in self._opened])

    def repeated(self) -> DataFrame:
        """Keys found in the least number of documents or more: ``key``."""
        return self._merged(self._runs()).where(F.col("documents") >= self._min_documents).select("key")

    def _runs(self) -> list[DataFrame]:
        return [run for level in self._levels for run in level]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy("key").agg(F.sum("documents").alias("documents"))

    def _store(self, level: int, counts: DataFrame) -> list[DataFrame]:
        """Add a run to a level, and merge the level if it is full; returns the runs that were merged."""
        if level == len(self._levels):
            self._levels.append([])
        runs = self._levels[level]
        runs.append(self._work.save(counts.sortWithinPartitions("key")))
        if len(runs) < self._runs_per_level:
            return []
        self._levels[level] = []
        return self._store(level + 1, self._merged(runs)) + runs

    def _exists(self, path: str) -> bool:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()).exists(path)

    def _list_runs(self) -> None:
        self._state += 1
        name = lambda run: self._opened[id(run)][1] if id(run) in self._opened else self._work.folder_of(run).rsplit("/", 1)[1]
        rows = [(self._state, level, name(run)) for level, runs in enumerate(self._levels) for run in runs]
        self._spark.createDataFrame(rows, STATE).coalesce(1).write.mode("append").parquet(self._states)

    def _open(self, folder: str) -> None:
        """Go on with the runs of the last state; those of earlier jobs are never deleted."""
        states = self._spark.read.schema(STATE).parquet(self._states)
        self._state = states.agg(F.max("state")).first()[0] or 0
        for _, level, name in states.where(F.col("state") == self._state).orderBy("level", "run").collect():
            run = self._spark.read.schema("key long, documents long").parquet(f"{folder}/{name}")
            self._levels += [[] for _ in range(level + 1 - len(self._levels))]
            self._levels[level].append(run)
            self._opened[id(run)] = run, name


def line_keys(text: Column, min_length: int = 1) -> Column:
    """A hash of each line's key, in text order; null where the key is shorter than ``min_length``."""
    key = lambda line: let(F.btrim(line, F.lit(WHITE_SPACE)), lambda k: F.when(F.length(k) >= min_length, F.xxhash64(k)))
    return F.transform(F.split(lower_ascii(text), "\n"), key)


def drop_repeated_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1, batches: int = BATCHES,
                        text_column: str = "text", report: str | None = None, runs_folder: str | None = None) -> DataFrame:
    """Remove every line whose key is found in at least ``min_documents`` documents.

    Returns the rows and columns of ``docs`` with the text's other lines joined
    again; each row counts as a document, repeated ones too.  Null and empty
    texts are one empty line, which stays, so they come back empty.  With
    ``report``, a struct column of that name adds ``n_lines`` and ``n_dropped``.
    With ``runs_folder``, the documents of earlier calls with that folder count
    too, and these are added to them.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "document-lines")
    rows = docs.select(F.struct("*").alias("row"), text_of(text_column).alias("text"))
    coded = rows.withColumn("text_code", F.unhex(F.md5(F.col("text").cast("binary"))))
    lines = work.save(coded.select("text_code", line_keys(F.col("text"), min_length).alias("keys"))
                      .withColumn("batch", F.pmod(F.xxhash64("text_code"), F.lit(batches))))

    runs = LineRuns(spark, min_documents, folder=runs_folder)
    for batch in range(batches):
        own = lines.where(F.col("batch") == batch)
        runs.add(own.select(F.explode(F.array_distinct("keys")).alias("key")).where("key is not null"))

    places = lines.dropDuplicates(["text_code"]).select("text_code", F.posexplode("keys").alias("place", "key"))
    kept = (places.join(runs.repeated(), "key", "left_anti")
            .groupBy("text_code").agg(F.sort_array(F.collect_list("place")).alias("kept")))
    kept = work.save(kept)
    work.drop(lines)
    places = F.coalesce("kept", F.array().cast("array<int>"))
    joined = coded.join(kept, "text_code", "left").select("row", let(F.split("text", "\n"), lambda own: F.struct(
        F.size(own).cast("long").alias("n_lines"), (F.size(own) - F.size(places)).cast("long").alias("n_dropped"),
        F.array_join(F.transform(places, lambda place: own[place]), "\n").alias("text"))).alias("result"))
    added = [F.struct("result.n_lines", "result.n_dropped").alias(report)] if report else []
    return joined.withColumn("row", F.col("row").withField(f"`{text_column}`", F.col("result.text"))).select("row.*", *added)
