"""Reports and analyses implemented as DataFrame transformations.

Inputs follow the schemas in :mod:`tillbook.sources.schemas`. Two rules prevent data skew from a very large merchant,
provider or account: rows are aggregated by id before names are joined, and plain window functions are used only
over calendar buckets, whose count per key does not grow with traffic. Row-level windows use
:mod:`tillbook.operators.ordered`.

Operators that range-partition, salt or iterate inspect their input eagerly, so calling one triggers a few Spark jobs.
"""
