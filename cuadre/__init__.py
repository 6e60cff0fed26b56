"""cuadre: store sales reporting for a multi-market retailer, built on Spark.

The package turns raw point-of-sale tickets, sales orders, ledger documents,
journal entries, flat invoices and till transactions into daily and
month-to-date store reports (net revenue, merchandise units, tickets, average
ticket, growth against last year, USD conversion, channel sections and totals).

Layout:

* ``sources``   - declared schemas, checked table reads, the FX feed parser.
* ``functions`` - ``Column -> Column`` helpers (rounding, growth, text, dates).
* ``operators`` - reusable ``DataFrame -> DataFrame`` steps (latest version,
  report periods, running month-to-date, section totals, as-of lookups).
* ``plans``     - the named jobs: clean line sets, analytics and the reports.
* ``streaming`` - Structured Streaming variants of the daily totals.
"""

__all__ = ["session"]
