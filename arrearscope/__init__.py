"""arrearscope: loan-collections contact-coverage analytics on Apache Spark.

The library turns six daily exports (account snapshots, the contact log, the
officer allocation sheet, the staff roster, risk predictions and the
delinquency file) into one account-level coverage table, the unpaid field
pool, a pack of coverage reports, worklists of under-contacted accounts and
data-quality audits. Every step is a DataFrame -> DataFrame function so that
Catalyst plans it and the cluster runs it.
"""

from arrearscope.config import RunConfig, DEFAULT_AS_OF

__all__ = ["RunConfig", "DEFAULT_AS_OF"]
