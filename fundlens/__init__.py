"""fundlens: reconcile investment-fund registries with control ledgers and audit monthly
filings (CDA and Balancete) at scale, as composable Spark DataFrame jobs.

Layout:

- ``functions``: column expressions that clean tax ids, fold text, read periods and protocols.
- ``sources``: table loading, landing of workbook cells and document texts, format routing.
- ``operators``: filters, per-key selection, chunked scans, joins, checks, summaries and the
  receipt extractors.
- ``sinks``: report datasets, quarantine tables and the keyed status table.
- ``plans``: end-to-end jobs taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs over arriving receipt files.
"""

SENTINEL = "Não possui"
"""Text written where nothing was found ("has none")."""

__all__ = ["SENTINEL"]
