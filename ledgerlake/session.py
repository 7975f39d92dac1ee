"""Session settings the ledger jobs expect, and where they may write."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every ledger job relies on: UTC wall clock for timestamps,
# adaptive execution for skewed accounts, and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def cluster_conf(total_cores: int, shuffle_bytes: int | None = None) -> dict:
    """Shuffle sizing for a cluster of ``total_cores`` executor cores.

    Starts with enough shuffle partitions for ~128 MB each when the shuffle
    size is known (at least three per core), and lets adaptive execution
    coalesce small ones and split skewed ones at run time."""
    parts = max(3 * total_cores, 200)
    if shuffle_bytes:
        parts = max(parts, shuffle_bytes // (128 << 20))
    return {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    }


def build_session(master: str | None = None, app_name: str = "ledgerlake",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster-wide folder named by ``spark.checkpoint.dir``, if any.

    Jobs put lineage cuts and published outputs under it; it must be shared
    storage that every executor can reach.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``DataFrame.checkpoint()`` writes to.

    This is ``spark.checkpoint.dir`` when the session names one. If it does not,
    a session on one machine gets a new temporary folder; on a cluster this is
    an error, as a machine's own folder would not survive the loss of an
    executor.
    """
    if not spark.sparkContext.getCheckpointDir():
        folder = shared_dir(spark)
        if not folder and not spark.sparkContext._jsc.sc().isLocal():
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        spark.sparkContext.setCheckpointDir(folder or tempfile.mkdtemp(prefix="ledgerlake-"))
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession, explicit: str | None = None) -> str:
    """Where jobs publish snapshots and side tables.

    ``explicit`` wins; else ``spark.ledgerlake.outputDir``; else a
    ``ledgerlake`` folder inside the checkpoint folder.
    """
    if explicit:
        return explicit.rstrip("/")
    configured = spark.conf.get("spark.ledgerlake.outputDir", None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark) or ensure_checkpoint_dir(spark)}/ledgerlake"


def source_output_root(spark: SparkSession, tables_dir: str) -> str:
    """Output folder for jobs over the tables of ``tables_dir``: one folder
    per source, so ledgers of different sources never share a snapshot
    history."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{output_root(spark)}/{tag}"


def reads_newest(spark: SparkSession) -> bool:
    """Whether jobs take the newest published ledger as their base.

    By default they read the stored ``entries`` and publish what would come of
    it as a draft. With ``spark.ledgerlake.base`` set to ``newest``, reports read
    the published ledger and change jobs build on each other."""
    return spark.conf.get("spark.ledgerlake.base", "stored") == "newest"


def ledger_name(spark: SparkSession) -> str:
    """Published history that change jobs add to."""
    return "ledger" if reads_newest(spark) else "ledger_draft"


def current_run(spark: SparkSession) -> str | None:
    """``spark.ledgerlake.runId``: a name for one batch of changes. Running a
    batch again under the same name does not apply it twice."""
    return spark.conf.get("spark.ledgerlake.runId", None)


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
