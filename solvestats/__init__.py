"""solvestats: member-activity analytics for a maths training site, on Spark.

The library turns stored web pages (or the cell texts and saved tables derived
from them) into typed member and activity tables, then computes gap-free yearly
metrics, breakdowns by gender and country, leaderboards, podiums and
per-member running-points distributions.  Every job is a plain
``DataFrame -> DataFrame`` function, so they compose with ``df.transform`` and
leave planning to Catalyst.

Subpackages:

* ``functions``  column expressions (number, date and sentence parsing)
* ``sources``    table readers, current-page selection, snapshots, CSV export
* ``operators``  extraction, cleaning, metrics, leaderboards, distributions,
                 data-quality checks
* ``plans``      composed reports
* ``streaming``  incremental versions of the ingestion and metric jobs
* ``jobs``       one function per named query, taking ``(spark, data_dir)``
"""

from solvestats.config import SiteConfig, DEFAULT_SITE

__all__ = ["SiteConfig", "DEFAULT_SITE"]
