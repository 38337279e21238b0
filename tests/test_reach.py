"""What reachability searches write, and what they find where many rounds follow a wide one."""

import datetime as dt
import json
import os
import subprocess
import sys
from pathlib import Path

from pyspark.sql import functions as F

from chainlens.operators import reach
from chainlens.plans import tracing
from chainlens.sources.schemas import TABLE_SCHEMAS
from chainlens.sources.workdir import shared_dir

START = dt.datetime(2021, 6, 1)
CHAIN = 12


def _star_and_chain(spark, starts):
    """Made-up edges: each start reaches 20,000 addresses at once, and c1 to c12 one after the other."""
    star = spark.range(20000).select(F.concat(F.lit("leaf"), "id").alias("to_address"), F.lit(START).alias("block_timestamp"))
    star = star.crossJoin(spark.createDataFrame([(s,) for s in starts], "from_address string"))
    chain = [(s, "c1", START) for s in starts] + [(f"c{i}", f"c{i + 1}", START + dt.timedelta(hours=i)) for i in range(1, CHAIN)]
    return star.unionByName(spark.createDataFrame(chain, "from_address string, to_address string, block_timestamp timestamp"))


def _written(spark, job):
    """The rows of a job, and how many bytes it left in the shared folder."""
    folder = Path(shared_dir(spark).removeprefix("file:"))

    def size():
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    before = size()
    rows = job().collect()
    return rows, size() - before


def test_late_rounds_write_only_what_they_improve(spark):
    edges = _star_and_chain(spark, ["s"])
    few, short = _written(spark, lambda: reach.single_source(edges, "s", None, 2))
    many, long = _written(spark, lambda: reach.single_source(edges, "s"))
    assert len(few) == 20002 and len(many) == 20000 + CHAIN
    found = {r["address"]: (r["first_hops"], r["first_arrival"], r["hops"], r["arrival"]) for r in many}
    for i in range(1, CHAIN + 1):
        at = START + dt.timedelta(hours=i - 1)
        assert found[f"c{i}"] == (i, at, i, at)
    assert 0 < long < 1.2 * short


def test_late_rounds_stay_small_for_several_seeds(spark, scratch):
    seeds = ["s1", "s2", "s3"]
    edges = _star_and_chain(spark, seeds)
    columns = [F.col(f.name) if f.name in edges.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS["eth_traces"]]
    edges.select(columns).write.parquet(f"{scratch}/eth_traces.parquet")
    few, short = _written(spark, lambda: tracing.reachable_within_window(spark, scratch, seeds, START, START))
    many, long = _written(spark, lambda: tracing.reachable_within_window(spark, scratch, seeds, START))
    assert len(few) == 20001 and len(many) == 20000 + CHAIN
    found = {r["address"]: (r["seed"], r["arrival"]) for r in many}
    assert all(found[f"c{i}"] == ("s1", START + dt.timedelta(hours=i - 1)) for i in range(1, CHAIN + 1))
    assert 0 < long < 1.2 * short


# Runs a search over a made-up star of 20,000 addresses and a chain, of as many edges as the last argument says.
SEARCH = """
import sys
from pyspark.sql import SparkSession
from chainlens.operators import reach
from chainlens.session import configure
from test_reach import _star_and_chain

folder, hops = sys.argv[1], int(sys.argv[2])
builder = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
builder = builder.config("spark.checkpoint.dir", folder + "/checkpoints").config("spark.eventLog.enabled", "true")
builder = builder.config("spark.eventLog.dir", "file://" + folder).config("spark.eventLog.compress", "false")
builder = builder.config("spark.eventLog.rolling.enabled", "true")
spark = configure(builder).getOrCreate()
print(reach.single_source(_star_and_chain(spark, ["s"]), "s", None, hops).count())
spark.stop()
"""


def _shuffled(folder, hops):
    """The number of addresses found, and how many records the search shuffled by Spark's event log."""
    os.makedirs(folder)
    here = Path(__file__).parent
    env = os.environ | {"PYTHONPATH": os.pathsep.join([str(here.parent), str(here), os.environ.get("PYTHONPATH", "")])}
    done = subprocess.run([sys.executable, "-c", SEARCH, folder, str(hops)], env=env, capture_output=True, text=True, check=True)
    records = 0
    for log in Path(folder).rglob("events_*"):
        for line in log.read_text().splitlines():
            event = json.loads(line)
            if event["Event"] == "SparkListenerTaskEnd":
                records += event["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"]
    return int(done.stdout.split()[-1]), records


def test_late_rounds_shuffle_only_what_they_may_improve(scratch):
    few, short = _shuffled(f"{scratch}/short", 2)
    many, long = _shuffled(f"{scratch}/long", CHAIN)
    assert (few, many) == (20002, 20000 + CHAIN)
    assert 0 < long < 1.2 * short
