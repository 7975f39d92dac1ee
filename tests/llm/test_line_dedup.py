import hashlib
import random
from collections import defaultdict

from ledgerlake.llm import line_dedup
from tests.llm.texts import SCHEMA, odd_rows

BLANKS = " \t\n\x0b\f\r"


def _plain(rows, min_docs=5, min_length=40):
    """The same by a table of all lines."""
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))

    holders = defaultdict(list)
    for doc_id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_length or len(holders[key(x)]) < min_docs
                or max(holders[key(x)]) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def _found(df):
    return sorted(tuple(r) for r in df.select("row.doc_id", "n_lines", "n_dropped", "kept").collect())


def test_equals_a_table_of_all_lines(spark):
    rng = random.Random(5)
    common = [f"Line {k} Über all the pages of this site, and longer" for k in range(30)] + ["short", "", " \t", "x" * 39, "é" * 40]
    rows = [(doc, "\n".join(rng.choice([" ", "", "\t"]) + rng.choice(common).swapcase() + rng.choice(["\r", "  ", ""])
                            for _ in range(rng.randrange(12)))) for doc in range(300)]
    rows += [(1000 + k, f"own line {k}\n{common[0]}\n{common[0]}") for k in range(40)] + [(-5, None), (-6, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert _found(line_dedup.drop_repeated_lines(table)) == _plain(rows)
    assert _found(line_dedup.drop_repeated_lines(table, 2, 3)) == _plain(rows, 2, 3)


def _batch(spark, start, end):
    return spark.range(start, end).selectExpr("id line", "1L docs", f"{start}L keeper")


def test_first_copy_stays_and_runs_are_merged(spark, tmp_path):
    runs = line_dedup.LineRuns(spark, str(tmp_path), merge_at=2)
    for start in (0, 5, 100, 3, 8):
        runs.add(_batch(spark, start, start + 10))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    held = {r.line: (r.docs, r.keeper) for r in runs.totals().collect()}
    first = {line: min(s for s in (0, 5) if s <= line < s + 10) for line in range(15)} | {15: 8, 16: 8, 17: 8}
    met = {line: sum(s <= line < s + 10 for s in (0, 5, 3, 8)) for line in range(18)}
    assert held == {line: (met[line], first[line]) for line in range(18)} | {k: (1, 100) for k in range(100, 110)}
    runs.close()


def test_runs_are_not_shuffled_again(spark, tmp_path):
    runs = line_dedup.LineRuns(spark, str(tmp_path))
    runs.add(_batch(spark, 0, 10))
    joined = _batch(spark, 5, 20).hint("merge").join(runs.tables()[0], "line", "left")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    runs.close()


def test_odd_rows(spark):
    rows = spark.createDataFrame(odd_rows(), SCHEMA)
    out = line_dedup.drop_repeated_lines(rows, min_docs=2, min_length=5)
    assert out.count() == rows.count() and out.where("row.`row` = 'own'").count() == rows.count()
    assert line_dedup.drop_repeated_lines(rows.limit(0)).count() == 0


def test_registered_columns(spark, tmp_path):
    text = "A line that stands on every page of the site\nown"
    spark.createDataFrame([(k, text) for k in range(6)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: tuple(r)[1:] for r in line_dedup.document_lines(spark, str(tmp_path)).collect()}
    assert rows[5] == (2, 0, hashlib.sha256(text.encode()).hexdigest())
    assert all(rows[k] == (2, 1, hashlib.sha256(b"own").hexdigest()) for k in range(5))
