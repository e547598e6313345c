"""shoplake: an online shop's streaming warehouse as Spark DataFrame jobs.

Layers, from raw input to reports:

* ``operators.logs``      behaviour-log parsing, quarantine, new-visitor repair, start/page/display split
* ``operators.changes``   database change envelopes, routing rules, dimension upserts, change history
* ``operators.facts``     typed fact rows of the routed change streams
* ``operators.orders``    order-line and payment wide tables (interval joins + dimension lookups)
* ``operators.visitors``  unique visits, bounces, visits and visitor statistics
* ``operators.keywords``  search phrases, tokenisation and keyword statistics
* ``operators.products``  product and province statistics
* ``operators.sequence``  skew-safe "next row" and "last value so far" per key
* ``plans``               whole jobs over a table folder, reports and analytics
* ``streaming``           the same operators as checkpointed Structured Streaming queries
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
