"""ledgerwise: daily trade-credit and cheque-risk decisions as Spark DataFrame jobs.

From order history, payment trackers and credit accounts the library builds per-store
exposure features, decides delivery holds, cheque acceptance and limits, credit
acceptance and limits, lists the day's deliveries that need a phone call, publishes
dated reports, and compares two runs to explain which decisions changed.

Layout:

* ``sources``   - declared input schemas, table and tracker readers, report sinks.
* ``functions`` - column expressions: tracker cell parsing and bounce-reason rules.
* ``operators`` - DataFrame -> DataFrame building blocks (customers, cheques, credit,
  policy, reports, comparison, analytics).
* ``plans``     - end-to-end jobs that read inputs, run operators and publish outputs.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

from ledgerwise.config import Policy

__all__ = ["Policy"]
