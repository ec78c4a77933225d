"""pricelens: Spark jobs for health-insurance price-transparency files.

Insurers publish machine-readable files (MRFs): table-of-contents (TOC)
documents that pair plans with files, in-network rate files and
out-of-network allowed-amount files.  This package turns those nested JSON
documents into flat, typed tables (toc, provider_references,
in_network_rates, allowed_amounts) and plans, checks, loads and reports on
them, all as distributed DataFrame jobs.

Layout
------
functions   Column expressions: URL and file-name parsing, identifier text,
            date reading.
sources     Readers for the raw tables and the streaming gzip/JSON splitter
            that turns each landed file into rows of top-level elements.
operators   DataFrame -> DataFrame transforms: TOC flattening, landing
            inventory and quarantine, allowed-amount and in-network
            flattening, download planning, graph and similarity jobs,
            analytics.
plans       Jobs with side effects: staged writes, ledgers, resumable loads,
            merges and archiving.
streaming   Structured Streaming versions of the loaders.
jobs        One function per named job taking (spark, folder) where
            ``folder`` holds the raw input tables as Parquet.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
