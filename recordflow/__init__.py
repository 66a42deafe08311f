"""recordflow: turn flattened document-store exports into clean, related and versioned tables on Spark.

The package is organised by what each part does:

* ``recordflow.functions`` - reusable ``Column`` expressions (timestamps, arrays, keys, BMI, flags).
* ``recordflow.operators`` - generic DataFrame operators (ordered scans, type-2 history, dimension
  building, data-quality checks, table diffs).
* ``recordflow.sources`` - reading exports and reference tables, landing, publishing and writing.
* ``recordflow.plans`` - the multi-facility patient-registry jobs composed from the operators.
* ``recordflow.streaming`` - the registry jobs that run continuously over arriving visit records.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
