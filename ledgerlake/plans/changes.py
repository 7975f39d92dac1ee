"""Change jobs: submissions, edits, deletions and the combined batch.

Each job works out its change from the newest version of the ledger and publishes it
on top (see :mod:`ledgerlake.sources.versions`), after the rejected changes. It writes
only rows that are new or edited and the places of those that no longer count. By
default the change is a draft on the stored ledger, which is never overwritten.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators import catalog, changes, ledger, reports
from ledgerlake.operators.common import bounded_broadcast, max_id
from ledgerlake.session import ensure_checkpoint_dir, new_run_id, source_output_root
from ledgerlake.sources.snapshots import publish_table
from ledgerlake.sources.tables import ENTRIES, ENTRY_COLUMNS, Tables
from ledgerlake.sources.versions import Change, LedgerVersions, Version

# Applied edits give every other column.
STAYING = ["id", "user_id", "created_at"]


def _pin(df: DataFrame) -> DataFrame:
    """Materialise a small intermediate that several outputs read (reviewed
    changes), so the ledger lookups behind it run once."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _review(t: Tables) -> DataFrame:
    return _pin(changes.review_submissions(t.new_entries, t.categories, t.accounts))


def _accepted(t: Tables) -> tuple[DataFrame, DataFrame]:
    reviewed = _review(t)
    return reviewed, changes.accept_submissions(reviewed, max_id(t.entries))


def _additions(reviewed: DataFrame, history: LedgerVersions, base: Version) -> DataFrame:
    """Accepted submissions with ids after all others, also their ``seq``."""
    return changes.accept_submissions(reviewed, history.top_id(base)).select(*ENTRY_COLUMNS, "seq")


def _places(history: LedgerVersions, base: Version, keys: DataFrame) -> DataFrame:
    """Where the entries named by ``keys`` stand, found in one pass over the ledger."""
    ids = bounded_broadcast(keys.select("id").distinct(), probe=keys)
    return _pin(history.places(base, *STAYING).join(ids, "id", "left_semi"))


def _edited(t: Tables, places: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The reviewed edits, the places of the entries they change, and those anew."""
    reviewed = _pin(changes.review_edits(t.edits, places, t.categories, t.accounts))
    hit = places.join(reviewed.where("status = 'applied'").select("id"), "id", "left_semi")
    return reviewed, hit, changes.apply_edits(hit, reviewed, t.edits)


def _deleted(places: DataFrame, keys: DataFrame) -> DataFrame:
    return places.join(keys.select("user_id", "id").distinct(), ["user_id", "id"], "left_semi")


def edit(t: Tables, history: LedgerVersions, base: Version) -> Change:
    """The waiting edits that apply to a version of the ledger."""
    _, hit, rows = _edited(t, _places(history, base, t.edits))
    return Change(rows, hit)


def delete(keys: DataFrame, history: LedgerVersions, base: Version) -> Change:
    """Entries whose owner and id equal one of ``keys``."""
    return Change(void=_deleted(_places(history, base, keys), keys))


def add(reviewed: DataFrame, history: LedgerVersions, base: Version) -> Change:
    """The accepted ones of reviewed submissions."""
    return Change(_additions(reviewed, history, base), new_ids=True)


def validate_new_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form check of every submission; accepted and rejected rows are
    published as two tables when an output root is set."""
    t = Tables(spark, tables_dir)
    checked = changes.validate_new_entries(t.new_entries)
    root = source_output_root(spark, tables_dir)
    rows = changes.validate_new_entries(t.new_entries, keep_columns=True)
    publish_table(spark, root, "form_accepted", rows.where(F.col("accepted")))
    publish_table(spark, root, "form_rejected", rows.where(~F.col("accepted")))
    return checked


def signed_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each submission's signed amount from its direction and magnitude."""
    return changes.signed_amounts(Tables(spark, tables_dir).new_entries)


def resolve_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen category names mapped to active category ids by exact name."""
    t = Tables(spark, tables_dir)
    names = t.new_entries.select("category_name").unionByName(t.edits.select("category_name"))
    return catalog.resolve_category(names, t.categories)


def assign_entry_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger ids for accepted submissions: after the largest stored id, in submission order."""
    _, accepted = _accepted(Tables(spark, tables_dir))
    return accepted.select("seq", "id")


def submit_new_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, sign and resolve submissions; append accepted ones with
    fresh ids; publish the next ledger and the rejects."""
    t = Tables(spark, tables_dir)
    reviewed, outcomes = _review(t), []
    publish_table(spark, source_output_root(spark, tables_dir), "submission_rejects",
                  reviewed.where(F.col("reason").isNotNull()).select("seq", "reason"))

    def change(history: LedgerVersions, base: Version) -> Change:
        accepted = _pin(_additions(reviewed, history, base))
        outcomes.append(changes.submission_outcomes(reviewed, accepted))
        return Change(accepted, new_ids=True)

    t.change_ledger(change)
    return outcomes[-1]


def entries_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next ledger with accepted submissions appended (published)."""
    t = Tables(spark, tables_dir)
    reviewed = _review(t)
    return t.change_ledger(lambda history, base: add(reviewed, history, base))


def entry_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt caption and sign-first amount text of each accepted submission."""
    t = Tables(spark, tables_dir)
    _, accepted = _accepted(t)
    return changes.receipts(accepted, t.accounts)


def apply_entry_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every edit; the edited ledger is published."""
    t = Tables(spark, tables_dir)
    outcomes = []

    def change(history: LedgerVersions, base: Version) -> Change:
        reviewed, hit, rows = _edited(t, _places(history, base, t.edits))
        outcomes.append(changes.edit_outcomes(reviewed))
        publish_table(spark, source_output_root(spark, tables_dir), "edit_rejects",
                      outcomes[-1].where(F.col("status") == "rejected"))
        return Change(rows, hit)

    t.change_ledger(change)
    return outcomes[-1]


def entries_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next ledger with owner-scoped edits applied (published)."""
    t = Tables(spark, tables_dir)
    return t.change_ledger(lambda history, base: edit(t, history, base))


def entries_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next ledger without the entries the owners asked to delete (published)."""
    t = Tables(spark, tables_dir)
    return t.change_ledger(lambda history, base: delete(t.delete_keys, history, base))


def edit_drafts(spark: SparkSession, tables_dir: str, whole_units: bool = False) -> DataFrame:
    """Stored entries as the edit form pre-fills them."""
    t = Tables(spark, tables_dir)
    return changes.drafts(t.entries.where(F.col("user_id").isNotNull()), t.categories,
                          t.accounts, whole_units)


def apply_change_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits, then deletions, then additions, as one published version.

    Ids of additions continue after the largest id of the ledger. Rejected edits and
    submissions are published with their reasons. The ledger is read once to find the
    entries named by edits and deletions. A repeated run publishes the same version.
    """
    t = Tables(spark, tables_dir)
    submissions = _review(t)

    def change(history: LedgerVersions, base: Version) -> Change:
        named = t.edits.select("id").unionByName(t.delete_keys.select("id"))
        places = _places(history, base, named)
        edits, hit, rows = _edited(t, places)
        rejects = (changes.edit_outcomes(edits).where(F.col("status") == "rejected")
                   .select(F.lit("edit").alias("change"), F.col("id").alias("key"), "user_id", "reason")
                   .unionByName(submissions.where(F.col("reason").isNotNull()).select(
                       F.lit("submission").alias("change"), F.col("seq").alias("key"), "user_id", "reason")))
        publish_table(spark, source_output_root(spark, tables_dir), "change_rejects", rejects)
        kept = changes.delete_keys(rows, t.delete_keys)
        added = _additions(submissions, history, base).select(*ENTRY_COLUMNS)
        void = hit.unionByName(_deleted(places, t.delete_keys), allowMissingColumns=True)
        return Change(kept.unionByName(added), void.select("file", "at").distinct(), new_ids=True)

    return t.change_ledger(change)


def ledger_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the waiting edits, deletions and new entries change in the ledger."""
    before = Tables(spark, tables_dir).entries
    return changes.ledger_diff(before, apply_change_batch(spark, tables_dir))


def _publish_in_turn(spark: SparkSession, tables_dir: str, name: str) -> tuple[LedgerVersions, dict[str, Version]]:
    """Publish the waiting edits, deletions and additions as a version each, in a
    history of their own. Steps that it has already are not applied again."""
    t = Tables(spark, tables_dir)
    history = t.history(name)
    steps = {
        "edits": lambda base: edit(t, history, base),
        "deletions": lambda base: delete(t.delete_keys, history, base),
        "additions": lambda base: add(_review(t), history, base),
    }
    return history, {step: history.publish(change, step) for step, change in steps.items()}


def reports_after_changes(spark: SparkSession, tables_dir: str, run_id: str = "") -> DataFrame:
    """Every account's months and balances after the waiting edits, deletions
    and new entries.

    The three changes are published in turn, each on top of the version before,
    in a history of this run. A restart under the same ``run_id`` goes on after
    the last published step and applies none twice."""
    history, steps = _publish_in_turn(spark, tables_dir, f"after_changes/{run_id or new_run_id()}")
    return reports.months_and_balances(history.read(steps["additions"]), Tables(spark, tables_dir).categories)


def refreshed_balances(spark: SparkSession, tables_dir: str, run_id: str = "") -> DataFrame:
    """The running balances that the waiting edits, deletions and new entries may alter:
    those of each account they touch, from the first day that they touch.

    The history of this run keeps day totals, which give the balances before that day.
    Stored balances of all other entries stay valid."""
    name = f"refreshed/{run_id or new_run_id()}"
    before = Tables(spark, tables_dir).history(name).keep_day_totals("day totals")
    history, steps = _publish_in_turn(spark, tables_dir, name)
    after = steps["additions"]
    starts = _pin(history.changed_entries(before, after).where("user_id IS NOT NULL")
                  .groupBy("user_id").agg(F.min("entry_date").alias("since")))
    return ledger.balances_since(history.read(after), history.day_totals(after), starts)


def undo_deletions(spark: SparkSession, tables_dir: str, run_id: str = "") -> DataFrame:
    """The ledger after the waiting edits, deletions and new entries were published in
    turn and the deletions then taken back. Deleted entries return as they last stood;
    what was published later stays. Only the list of void places changes."""
    history, steps = _publish_in_turn(spark, tables_dir, f"undone/{run_id or new_run_id()}")
    return history.read(history.undo_deletions(steps["deletions"].number))


def concurrent_changes(spark: SparkSession, tables_dir: str, run_id: str = "") -> DataFrame:
    """The ledger after four jobs changed it at the same time, all from the stored one:
    edits, deletions, new income and new expenses. ``source`` and ``source_id`` name the
    stored entry or the submission behind each row.

    Whoever publishes later works its change out again on what the others published, so
    the result does not depend on who is first."""
    t = Tables(spark, tables_dir)
    history = t.history(f"concurrent/{run_id or new_run_id()}")
    reviewed = _review(t)
    sides = t.new_entries.select("seq", "direction")
    income, expenses = (reviewed.join(sides.where(F.col("direction") == side), "seq", "left_semi")
                        for side in changes.DIRECTIONS)
    writers: dict[str, Callable[[Version], Change]] = {
        "edits": lambda base: edit(t, history, base),
        "deletions": lambda base: delete(t.delete_keys, history, base),
        "income": lambda base: add(income, history, base),
        "expenses": lambda base: add(expenses, history, base),
    }
    with ThreadPoolExecutor(len(writers)) as pool:
        for done in [pool.submit(history.publish, change, run) for run, change in writers.items()]:
            done.result()
    rows = history.read(history.newest(), T.StructType([*ENTRIES.fields, T.StructField("seq", T.LongType())]))
    return rows.select(F.when(F.col("seq").isNull(), "ledger").otherwise("new").alias("source"),
                       F.coalesce("seq", "id").alias("source_id"), *ENTRY_COLUMNS)
