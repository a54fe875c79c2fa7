"""recordshift: migrate and reconcile relational records and their attached files with Spark.

Subpackages:

- ``functions``: column expressions (text cleaning, dates, file naming).
- ``operators``: generic DataFrame operators (keys, joins, table changes, search, checks).
- ``sources``: the source extract, target tables, manifests and the attachment store.
- ``plans``: the clinic migration pipelines and the runner that chains them.
- ``streaming``: incremental versions of the appointment load and the document reconciliation.
- ``jobs``: one ready-to-run job per report or load step, over an extract folder.
"""

__version__ = "0.1.0"
