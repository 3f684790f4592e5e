"""The history of records against a plain replay, whatever the batches, stops and repeats."""

import random
from datetime import datetime, timedelta

import pytest

from sortiekit.streaming import history
from sortiekit.streaming.sources import landed_stream

START = datetime(2026, 10, 1)
SCHEMA = "record_id long, loaded_at timestamp, MSNDATE string, WEAPONTYPE string"


def _deliveries():
    """Deliveries made up for the test: few contents, so that records return to earlier ones; some are copies."""
    rng = random.Random(9)
    rows = [(rng.randrange(40), START + timedelta(hours=h), rng.choice(["a", None]), rng.choice(["x", "", None])) for h in range(400)]
    return sorted(rows + rng.sample(rows, 60), key=lambda r: r[1])


def _replayed(rows):
    versions = {}
    for record_id, loaded_at, *content in dict.fromkeys(rows):
        own = versions.setdefault(record_id, [])
        if own and own[-1]["content"] == content:
            own[-1]["n"] += 1
            continue
        if own:
            own[-1]["to"] = loaded_at
        own.append({"from": loaded_at, "to": None, "n": 1, "content": content})
    return sorted(((i, n, v["from"], v["to"], v["n"], *v["content"]) for i, own in versions.items() for n, v in enumerate(own, 1)), key=str)


@pytest.mark.parametrize("cuts", [[], [1, 2, 130, 131, 300], [230]])
def test_history_equals_a_replay_after_a_restart(spark, scratch_dir, cuts):
    rows = _deliveries()
    landing, out, checkpoint = (f"{scratch_dir}/{name}" for name in ("landing", "out", "checkpoint"))
    edges = [0, *cuts, len(rows)]
    schema = spark.createDataFrame([], SCHEMA).schema
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        spark.createDataFrame(rows[a:b], schema).coalesce(1).write.mode("append").parquet(landing)
        if i % 2 or b == len(rows):  # every run starts the job anew and takes what has landed since
            history.run_history(landed_stream(spark, landing, schema), out, checkpoint).awaitTermination()
    kept = history.read_history(spark, out)
    assert sorted(map(tuple, kept.collect()), key=str) == _replayed(rows)
    moment = START + timedelta(hours=200)
    latest = {r[0]: r[2:] for r in rows if r[1] <= moment}
    assert {r.record_id: (r.MSNDATE, r.WEAPONTYPE) for r in history.records_at(kept, moment).collect()} == latest


def test_a_repeated_batch_changes_nothing(spark):
    rows = _deliveries()
    log = spark.createDataFrame([], history._history_schema(spark.createDataFrame([], SCHEMA).schema))
    first = history.changed_versions(log, spark.createDataFrame(rows[:200], SCHEMA))
    again = history.changed_versions(log, spark.createDataFrame(rows[:200], SCHEMA).repartition(7))
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
