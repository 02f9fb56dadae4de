"""countywise: daily running-total reports turned into comparable regional trends on Spark.

Every public function is either a column expression (``countywise.functions``), a
``DataFrame -> DataFrame`` step (``countywise.operators``), a reader or writer
(``countywise.sources``), a composed job (``countywise.plans``) or a streaming job
(``countywise.streaming``). Jobs build one lazy plan; nothing is collected to the driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
