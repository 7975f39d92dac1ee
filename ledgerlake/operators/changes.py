"""Ledger changes as tables: form submissions, full-replacement edits and
owner-scoped deletions, each producing the next ledger and a list of
rejected changes with reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import DEFAULT_PROFILE, money_digits_sql, signed_money_text
from ledgerlake.functions.months import utc_date
from ledgerlake.operators.catalog import resolve_active
from ledgerlake.operators.common import assign_rising_ids, bounded_broadcast
from ledgerlake.operators.ledger import enrich
from ledgerlake.operators.reports import months_and_balances_sql
from ledgerlake.sources.tables import ENTRY_COLUMNS, MONEY

DIRECTIONS = ["Income", "Expense"]
METHODS = ["Card", "Cash"]
# Largest magnitude a decimal(12,2) amount can hold.
AMOUNT_LIMIT = "9999999999.99"


def _is_direction(col: Column) -> Column:
    return F.coalesce(col.isin(DIRECTIONS), F.lit(False))


def signed(direction: Column, raw_amount: Column) -> Column:
    """The stored amount: the magnitude for ``Income`` exactly, its negation
    for anything else. The category's flag plays no part."""
    return F.when(direction == F.lit("Income"), raw_amount).otherwise(-raw_amount).cast(MONEY)


def signed_amounts(new_entries: DataFrame) -> DataFrame:
    return new_entries.select("seq", signed(F.col("direction"), F.col("raw_amount")).alias("amount"))


SIGNED_AMOUNTS_SQL = """
SELECT seq, CAST(CASE WHEN direction = 'Income' THEN raw_amount ELSE -raw_amount END AS DECIMAL(12,2)) AS amount
FROM new_entries
"""


def form_check(item: Column, raw_amount: Column) -> Column:
    """The entry form's own rule: reason ``item`` or ``amount``, else null.
    Whitespace-only items pass; cents are accepted."""
    return (F.when(item.isNull() | (item == F.lit("")), F.lit("item"))
             .when(raw_amount.isNull() | (raw_amount <= 0), F.lit("amount")))


def validate_new_entries(new_entries: DataFrame, keep_columns: bool = False) -> DataFrame:
    """``accepted`` and ``reason`` by ``seq``, or beside all columns."""
    reason = form_check(F.col("item"), F.col("raw_amount"))
    return new_entries.select("*" if keep_columns else "seq", reason.isNull().alias("accepted"), reason.alias("reason"))


VALIDATE_NEW_ENTRIES_SQL = """
SELECT seq, reason IS NULL AS accepted, reason FROM (
  SELECT seq, CASE WHEN item IS NULL OR item = '' THEN 'item'
                   WHEN raw_amount IS NULL OR raw_amount <= 0 THEN 'amount' END AS reason
  FROM new_entries) t
"""


def with_tracking(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``tracks_payment`` (false for unknown owners)."""
    acct = bounded_broadcast(accounts.select(F.col("user_id").alias("_owner"),
                                             F.col("tracks_payment").alias("_tracks")))
    joined = df.join(acct, df["user_id"] == acct["_owner"], "left")
    return joined.withColumn("tracks_payment", F.coalesce("_tracks", F.lit(False))).drop(
        "_owner", "_tracks")


def _bad_method(tracks: Column, method: Column) -> Column:
    return tracks & method.isNotNull() & ~method.isin(METHODS)


def constraint_reason(amount: Column, required: list[Column]) -> Column:
    """Declared ledger constraints on a row about to be written: required
    columns present, amount within the money range."""
    missing = F.lit(False)
    for c in required:
        missing = missing | c.isNull()
    out_of_range = F.abs(amount) > F.lit(AMOUNT_LIMIT).cast("decimal(13,2)")
    return F.when(missing | F.coalesce(out_of_range, F.lit(False)), F.lit("constraint"))


# -------------------------------------------------------------- additions

def review_submissions(new_entries: DataFrame, categories: DataFrame,
                       accounts: DataFrame) -> DataFrame:
    """Every submission with ``reason`` (first failing rule, or null) and
    the ledger values it would get. Ids are not assigned yet."""
    rows = with_tracking(resolve_active(new_entries, categories), accounts)
    tracks, pm = F.col("tracks_payment"), F.col("payment_method")
    form = form_check(F.col("item"), F.col("raw_amount"))
    amount = signed(F.col("direction"), F.col("raw_amount"))
    entry_date = F.coalesce("entry_date", utc_date(F.col("submitted_at")))
    reason = (F.when(F.col("user_id").isNull(), F.lit("owner"))
               .when(form.isNotNull(), form)
               .when(~_is_direction(F.col("direction")), F.lit("direction"))
               .when(F.col("category_id").isNull(), F.lit("category"))
               .when(_bad_method(tracks, pm), F.lit("payment"))
               .otherwise(constraint_reason(amount, [F.col("item"), entry_date,
                                                     F.col("submitted_at")])))
    return rows.select(
        "seq", "user_id", "item", "category_name", "category_id", reason.alias("reason"),
        entry_date.alias("entry_date"), amount.alias("amount"),
        F.coalesce("note", F.lit("")).alias("note"),
        F.when(tracks, F.coalesce(pm, F.lit("Card"))).alias("payment_method"),
        F.col("submitted_at").alias("created_at"), "tracks_payment")


def accept_submissions(reviewed: DataFrame, base_id: int) -> DataFrame:
    """Accepted submissions with ledger ids ``base_id + 1, ...`` in ``seq``
    order (distributed; see :func:`assign_rising_ids`)."""
    accepted = reviewed.where(F.col("reason").isNull())
    return assign_rising_ids(accepted, ["seq"], base_id)


def submission_outcomes(reviewed: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per submission: status, reason and, when accepted, the entry."""
    cols = ["id", "user_id", "item", "entry_date", "category_id", "amount", "note",
            "payment_method", "created_at"]
    ok = accepted.select("seq", F.lit("accepted").alias("status"),
                         F.lit(None).cast("string").alias("reason"), *cols)
    typed = {f.name: f.dataType for f in ok.schema.fields}
    bad = reviewed.where(F.col("reason").isNotNull()).select(
        "seq", F.lit("rejected").alias("status"), "reason",
        *[F.lit(None).cast(typed[c]).alias(c) for c in cols])
    return ok.unionByName(bad)


def receipts(accepted: DataFrame, accounts: DataFrame) -> DataFrame:
    """Caption ``category · date[ · method]`` and a sign-first amount."""
    prof = bounded_broadcast(accounts.select(
        F.col("user_id").alias("_owner"), "symbol", "decimals", "thousands_sep", "decimal_sep"))
    rows = accepted.join(prof, accepted["user_id"] == prof["_owner"], "left")
    for field in ("symbol", "decimals", "thousands_sep", "decimal_sep"):
        rows = rows.withColumn(field, F.coalesce(field, F.lit(DEFAULT_PROFILE[field])))
    method = F.when(F.col("payment_method").isNotNull(),
                    F.concat(F.lit(" · "), F.col("payment_method"))).otherwise(F.lit(""))
    caption = F.concat(F.col("category_name"), F.lit(" · "),
                       F.date_format("entry_date", "yyyy-MM-dd"), method)
    return rows.select("seq", caption.alias("caption"),
                       signed_money_text(F.col("amount")).alias("amount_text"))


# ------------------------------------------------------------------ edits

def review_edits(edits: DataFrame, entries: DataFrame, categories: DataFrame,
                 accounts: DataFrame) -> DataFrame:
    """Every edit with ``status``/``reason`` and the values it would write.

    Only the (id, user_id) keys named by edits are looked up in the ledger:
    the edit keys are broadcast when small, so the ledger is not shuffled.
    """
    keys = edits.select("id", "user_id").where(F.col("user_id").isNotNull()).distinct()
    owned_keys = (entries.select("id", "user_id")
                  .join(bounded_broadcast(keys), ["id", "user_id"], "left_semi")
                  .withColumn("_matched", F.lit(True)))
    repeats = edits.groupBy("id").agg(F.count(F.lit(1)).alias("_copies"))
    rows = (edits.join(repeats, "id", "left")
                 .join(owned_keys, ["id", "user_id"], "left"))
    rows = with_tracking(resolve_active(rows, categories), accounts)
    tracks, pm = F.col("tracks_payment"), F.col("payment_method")
    amount = signed(F.col("direction"), F.col("raw_amount"))
    reason = (F.when(F.col("_copies") > 1, F.lit("duplicate"))
               .when(F.col("_matched").isNull(), F.lit("no match"))
               .when(F.col("category_id").isNull(), F.lit("category"))
               .when(~_is_direction(F.col("direction")), F.lit("direction"))
               .when(F.col("item").isNull() | F.col("entry_date").isNull()
                     | F.col("raw_amount").isNull(), F.lit("null field"))
               .when(F.col("raw_amount") < 0, F.lit("amount"))
               .when(_bad_method(tracks, pm), F.lit("payment"))
               .otherwise(constraint_reason(amount, [F.col("item"), F.col("entry_date")])))
    return rows.select(
        "id", "user_id", "edited_at", "item", "entry_date", "category_id",
        amount.alias("amount"), "note",
        F.when(tracks, F.coalesce(pm, F.lit("Cash"))).alias("payment_method"),
        F.when(reason.isNull(), F.lit("applied")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"))


def edit_outcomes(reviewed: DataFrame) -> DataFrame:
    return reviewed.select("id", "user_id", "edited_at", "status", "reason")


def apply_edits(entries: DataFrame, reviewed: DataFrame,
                edits_probe: DataFrame | None = None) -> DataFrame:
    """The next ledger: applied edits overwrite item, date, category,
    amount, note and method (null included); id, owner and creation time
    stay. A match flag, not ``coalesce``, decides which value wins. ``entries``
    that are all edited need no columns but those that stay."""
    fields = ["item", "entry_date", "category_id", "amount", "note", "payment_method"]
    applied = reviewed.where(F.col("status") == "applied").select(
        F.col("id").alias("_eid"), F.lit(True).alias("_hit"),
        *[F.col(f).alias(f"_new_{f}") for f in fields])
    small = bounded_broadcast(applied, probe=edits_probe)
    joined = entries.join(small, entries["id"] == small["_eid"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(*[
        F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c) if c in entries.columns else None).alias(c)
        if c in fields else F.col(c) for c in ENTRY_COLUMNS])


# -------------------------------------------------------------- deletions

def delete_keys(entries: DataFrame, keys: DataFrame, keys_probe: DataFrame | None = None) -> DataFrame:
    """Remove entries whose (user_id, id) equals a key exactly. Keys for
    other owners or unknown ids remove nothing; null owners never match."""
    distinct = keys.select("user_id", "id").distinct()
    return entries.join(bounded_broadcast(distinct, probe=keys_probe), ["user_id", "id"],
                        "left_anti").select(
        *ENTRY_COLUMNS)


# ----------------------------------------------------------------- drafts

def ledger_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Entries that were added, edited or deleted from ``old`` to ``new``, paired
    by id, with the names of the columns that changed and the effect on the
    account's balance. Entries that stayed as they were are left out."""
    fields = [c for c in ENTRY_COLUMNS if c != "id"]
    before = old.select(F.col("id"), F.struct(*fields).alias("before"))
    after = new.select(F.col("id"), F.struct(*fields).alias("after"))
    was, now = F.col("before"), F.col("after")
    names = F.array_compact(F.array(*[F.when(~was[c].eqNullSafe(now[c]), F.lit(c)) for c in fields]))
    paired = before.join(after, "id", "full").where(~was.eqNullSafe(now))
    change = (F.when(was.isNull(), F.lit("added")).when(now.isNull(), F.lit("deleted"))
              .otherwise(F.lit("edited")))
    return paired.select(
        "id", F.when(now.isNull(), was["user_id"]).otherwise(now["user_id"]).alias("user_id"),
        change.alias("change"),
        F.when(change == "edited", F.array_join(names, ",")).alias("changed_columns"),
        (F.coalesce(now["amount"], F.lit(0).cast(MONEY)) - F.coalesce(was["amount"], F.lit(0).cast(MONEY)))
        .alias("amount_change"))


def drafts(entries: DataFrame, categories: DataFrame, accounts: DataFrame,
           whole_units: bool = False) -> DataFrame:
    """Entries as the edit form pre-fills them."""
    rows = with_tracking(enrich(entries, categories), accounts)
    magnitude = F.abs("amount")
    if whole_units:
        magnitude = F.floor(magnitude)
    pm = F.col("payment_method")
    return rows.select(
        "id", "item", "entry_date", "category_name",
        F.when(F.col("amount") > 0, F.lit("Income")).otherwise(F.lit("Expense")).alias("direction"),
        magnitude.cast(MONEY).alias("raw_amount"),
        F.when(F.col("tracks_payment"),
               F.when(F.coalesce(pm.isin(METHODS), F.lit(False)), pm).otherwise(F.lit("Cash"))
               ).alias("payment_method"),
        F.coalesce("note", F.lit("")).alias("note"))


EDIT_DRAFTS_SQL = """
SELECT e.id, e.item, e.entry_date, c.name AS category_name,
  CASE WHEN e.amount > 0 THEN 'Income' ELSE 'Expense' END AS direction,
  CAST(ABS(e.amount) AS DECIMAL(12,2)) AS raw_amount,
  CASE WHEN a.tracks_payment THEN CASE WHEN e.payment_method IN ('Card', 'Cash') THEN e.payment_method ELSE 'Cash' END END AS payment_method,
  COALESCE(e.note, '') AS note
FROM entries e LEFT JOIN categories c ON e.category_id = c.id LEFT JOIN accounts a ON a.user_id = e.user_id
WHERE e.user_id IS NOT NULL
"""


SUBMIT_NEW_ENTRIES_SQL = """
WITH r AS (
  SELECT n.*, c.id AS cid, COALESCE(a.tracks_payment, false) AS tracks,
    CASE WHEN n.user_id IS NULL THEN 'owner'
         WHEN n.item IS NULL OR n.item = '' THEN 'item'
         WHEN n.raw_amount IS NULL OR n.raw_amount <= 0 THEN 'amount'
         WHEN n.direction IS NULL OR n.direction NOT IN ('Income', 'Expense') THEN 'direction'
         WHEN c.id IS NULL THEN 'category'
         WHEN COALESCE(a.tracks_payment, false) AND n.payment_method IS NOT NULL
              AND n.payment_method NOT IN ('Card', 'Cash') THEN 'payment' END AS reason
  FROM new_entries n
  LEFT JOIN categories c ON c.name = n.category_name AND NOT c.archived
  LEFT JOIN accounts a ON a.user_id = n.user_id),
h AS (SELECT COALESCE(MAX(id), 0) AS h FROM entries)
SELECT seq, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
  CASE WHEN reason IS NULL THEN (SELECT h FROM h) + ROW_NUMBER() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS id,
  CASE WHEN reason IS NULL THEN user_id END AS user_id,
  CASE WHEN reason IS NULL THEN item END AS item,
  CASE WHEN reason IS NULL THEN COALESCE(entry_date, CAST(submitted_at AT TIME ZONE 'UTC' AS DATE)) END AS entry_date,
  CASE WHEN reason IS NULL THEN cid END AS category_id,
  CASE WHEN reason IS NULL THEN CAST(CASE WHEN direction = 'Income' THEN raw_amount ELSE -raw_amount END AS DECIMAL(12,2)) END AS amount,
  CASE WHEN reason IS NULL THEN COALESCE(note, '') END AS note,
  CASE WHEN reason IS NULL AND tracks THEN COALESCE(payment_method, 'Card') END AS payment_method,
  CASE WHEN reason IS NULL THEN submitted_at END AS created_at
FROM r
"""

ASSIGN_ENTRY_IDS_SQL = "SELECT seq, id FROM (" + SUBMIT_NEW_ENTRIES_SQL + ") s WHERE status = 'accepted'"

ENTRIES_APPEND_SQL = """
SELECT id, user_id, item, entry_date, category_id, amount, note, payment_method, created_at FROM entries
UNION ALL
SELECT id, user_id, item, entry_date, category_id, amount, note, payment_method, created_at
FROM (""" + SUBMIT_NEW_ENTRIES_SQL + """) s WHERE status = 'accepted'
"""

APPLY_ENTRY_EDITS_REVIEW_SQL = """
WITH d AS (SELECT id, COUNT(*) AS copies FROM edits GROUP BY id)
SELECT x.*, CASE WHEN reason IS NULL THEN 'applied' ELSE 'rejected' END AS status FROM (
  SELECT ed.*, c.id AS cid, COALESCE(a.tracks_payment, false) AS tracks,
    CASE WHEN d.copies > 1 THEN 'duplicate'
         WHEN NOT EXISTS (SELECT 1 FROM entries e WHERE e.id = ed.id AND e.user_id = ed.user_id) THEN 'no match'
         WHEN c.id IS NULL THEN 'category'
         WHEN ed.direction IS NULL OR ed.direction NOT IN ('Income', 'Expense') THEN 'direction'
         WHEN ed.item IS NULL OR ed.entry_date IS NULL OR ed.raw_amount IS NULL THEN 'null field'
         WHEN ed.raw_amount < 0 THEN 'amount'
         WHEN COALESCE(a.tracks_payment, false) AND ed.payment_method IS NOT NULL
              AND ed.payment_method NOT IN ('Card', 'Cash') THEN 'payment' END AS reason
  FROM edits ed JOIN d ON d.id = ed.id
  LEFT JOIN categories c ON c.name = ed.category_name AND NOT c.archived
  LEFT JOIN accounts a ON a.user_id = ed.user_id) x
"""

APPLY_ENTRY_EDITS_SQL = "SELECT id, user_id, edited_at, status, reason FROM (" + APPLY_ENTRY_EDITS_REVIEW_SQL + ") r"

ENTRIES_UPDATE_SQL = """
WITH r AS (""" + APPLY_ENTRY_EDITS_REVIEW_SQL + """), ap AS (SELECT * FROM r WHERE status = 'applied')
SELECT e.id, e.user_id,
  CASE WHEN ap.id IS NULL THEN e.item ELSE ap.item END AS item,
  CASE WHEN ap.id IS NULL THEN e.entry_date ELSE ap.entry_date END AS entry_date,
  CASE WHEN ap.id IS NULL THEN e.category_id ELSE ap.cid END AS category_id,
  CASE WHEN ap.id IS NULL THEN e.amount
       ELSE CAST(CASE WHEN ap.direction = 'Income' THEN ap.raw_amount ELSE -ap.raw_amount END AS DECIMAL(12,2)) END AS amount,
  CASE WHEN ap.id IS NULL THEN e.note ELSE ap.note END AS note,
  CASE WHEN ap.id IS NULL THEN e.payment_method
       WHEN ap.tracks THEN COALESCE(ap.payment_method, 'Cash') END AS payment_method,
  e.created_at
FROM entries e LEFT JOIN ap ON ap.id = e.id
"""

ENTRIES_DELETE_SQL = """
SELECT * FROM entries e
WHERE NOT EXISTS (SELECT 1 FROM delete_keys k WHERE k.user_id = e.user_id AND k.id = e.id)
"""

APPLY_CHANGE_BATCH_SQL = """
SELECT * FROM (""" + ENTRIES_UPDATE_SQL + """) e
WHERE NOT EXISTS (SELECT 1 FROM delete_keys k WHERE k.user_id = e.user_id AND k.id = e.id)
UNION ALL
SELECT id, user_id, item, entry_date, category_id, amount, note, payment_method, created_at
FROM (""" + SUBMIT_NEW_ENTRIES_SQL + """) s WHERE status = 'accepted'
"""

UNDO_DELETIONS_SQL = ENTRIES_UPDATE_SQL + """
UNION ALL
SELECT id, user_id, item, entry_date, category_id, amount, note, payment_method, created_at
FROM (""" + SUBMIT_NEW_ENTRIES_SQL + """) s WHERE status = 'accepted'
"""

LEDGER_DIFF_SQL = """
SELECT * FROM (
  SELECT COALESCE(o.id, n.id) AS id, CASE WHEN n.id IS NULL THEN o.user_id ELSE n.user_id END AS user_id,
    CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'deleted' ELSE 'edited' END AS change,
    CASE WHEN o.id IS NOT NULL AND n.id IS NOT NULL THEN concat_ws(',',
""" + ",\n".join(f"      CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END"
                 for c in ENTRY_COLUMNS if c != "id") + """) END AS changed_columns,
    CAST(COALESCE(n.amount, 0) - COALESCE(o.amount, 0) AS DECIMAL(13,2)) AS amount_change
  FROM entries o FULL JOIN (""" + APPLY_CHANGE_BATCH_SQL + """) n ON n.id = o.id) d
WHERE changed_columns IS NULL OR changed_columns <> ''
"""

RESOLVE_CATEGORY_SQL = """
SELECT n.category_name, c.id AS category_id, c.id IS NOT NULL AS active
FROM (SELECT category_name FROM new_entries UNION SELECT category_name FROM edits) n
LEFT JOIN categories c ON c.name = n.category_name AND NOT c.archived
WHERE n.category_name IS NOT NULL
"""

ENTRY_RECEIPTS_SQL = """
SELECT s.seq,
  n.category_name || ' · ' || strftime(s.entry_date, '%Y-%m-%d')
    || CASE WHEN s.payment_method IS NOT NULL THEN ' · ' || s.payment_method ELSE '' END AS caption,
  CASE WHEN s.amount > 0 THEN '+' ELSE '-' END || COALESCE(a.symbol, 'Rp') || ' ' ||
  """ + money_digits_sql("s.amount", "COALESCE(a.decimals, 2)", "COALESCE(a.thousands_sep, '.')",
                        "COALESCE(a.decimal_sep, ',')") + """ AS amount_text
FROM (""" + SUBMIT_NEW_ENTRIES_SQL + """) s JOIN new_entries n ON n.seq = s.seq
LEFT JOIN accounts a ON a.user_id = s.user_id
WHERE s.status = 'accepted'
"""

REPORTS_AFTER_CHANGES_SQL = months_and_balances_sql(APPLY_CHANGE_BATCH_SQL)

REFRESHED_BALANCES_SQL = """
WITH later AS (SELECT id, user_id, entry_date, amount FROM (""" + APPLY_CHANGE_BATCH_SQL + """) a),
stored AS (SELECT id, user_id, entry_date, amount FROM entries),
changed AS ((SELECT * FROM later EXCEPT ALL SELECT * FROM stored)
            UNION ALL (SELECT * FROM stored EXCEPT ALL SELECT * FROM later)),
starts AS (SELECT user_id, MIN(entry_date) AS since FROM changed WHERE user_id IS NOT NULL GROUP BY user_id),
balances AS (
  SELECT *, CAST(SUM(amount) OVER (PARTITION BY user_id ORDER BY entry_date, id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS running_balance
  FROM later)
SELECT b.* FROM balances b JOIN starts s ON b.user_id = s.user_id AND b.entry_date >= s.since
"""
