"""Maritime emissions analytics on Spark DataFrames.

The library joins ship CO2 reports, AIS position tracks and gridded weather
into voyage-day efficiency features, bins them, mines association rules,
clusters voyages into archetypes, estimates fuel and speed changes under
weather scenarios and ingests event streams into an encrypted, audited store.

Subpackages:

* ``sources``   -- readers and writers for report CSV, Parquet and weather files.
* ``functions`` -- column expressions (EEOI, great-circle distance, parsing).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``plans``     -- end-to-end jobs that read a table folder and return a DataFrame.
* ``streaming`` -- Structured Streaming jobs with checkpoints and idempotent sinks.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
