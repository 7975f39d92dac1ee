"""ledgerlake: income and expense ledgers of many accounts, as Spark jobs.

Every report, filter, change and import is a lazy DataFrame function that
works on all accounts at once. ``user_id`` is a grouping and window key,
money is exact ``decimal(12,2)``, and changes arrive as tables that produce
a new ledger snapshot.

Layout:

* ``sources``   - declared table schemas, readers, workbook files, snapshots
* ``functions`` - column expressions (months, money text, text matching)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - jobs that read a folder of tables and run a whole query
* ``streaming`` - the same rules kept up to date over streamed input
"""

__version__ = "0.1.0"
