"""Healthcare billing ingestion, validation and reconciliation on Spark DataFrames.

The library turns uploaded billing, patient and dispensing sheets into validated
invoices, a deduplicated patient registry and inventory journal entries; keeps the
customer, item, site, contract and patient masters in step with an ERP's feeds;
prepares batched requests for the ERP and reconciles its replies with the rows
they came from.  Every step is a DataFrame transformation over all uploads at
once; I/O happens only at the edges (``facturo.sources``, ``facturo.sinks``).
"""

from facturo.rules import Rules

__all__ = ["Rules"]
__version__ = "0.1.0"
