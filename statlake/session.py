"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps (zoneless columns hold UTC
# wall time), adaptive execution for skewed keys and small partitions, and
# last-wins maps for repeated CSV header names.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "statlake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    for key, value in {**SESSION_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, as the cluster names it.

    The folder comes from ``spark.checkpoint.dir`` or the context's
    checkpoint directory.  Only a local-mode session without one gets a
    fresh folder of its own, since there the machine is the whole cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="statlake-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from there.

    Used where many plans share one expensive input (the parsed feed, parent
    tables), by iterative operators so that a lost executor never replays the
    whole chain of rounds, and where values computed from one partitioning
    (such as row positions) must stay fixed.  Select the columns that are needed
    before.  Spark removes the files when nothing refers to them any more, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs inside the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/statlake-work/{name}-{uuid.uuid4().hex[:12]}"


def run_concurrently(tasks: list, max_workers: int = 8) -> list:
    """Run independent Spark actions as concurrent jobs and return their results in order.

    Small jobs (one table write, one count) leave most executor slots idle;
    submitting them together from a few driver threads lets the scheduler
    fill the cluster.  The first failure stops the rest: waiting tasks are not
    started, running Spark jobs are cancelled, and the failure is raised.
    """
    if not tasks:
        return []
    context, tag = SparkContext.getOrCreate(), f"statlake-{uuid.uuid4().hex}"

    def run(task):
        context.addJobTag(tag)
        return task()

    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(run, task) for task in tasks]
        finished, running = wait(futures, return_when=FIRST_EXCEPTION)
        failure = next((f.exception() for f in finished if f.exception()), None)
        if failure:
            for future in running:
                future.cancel()
            context.cancelJobsWithTag(tag)
            raise failure
    return [f.result() for f in futures]
