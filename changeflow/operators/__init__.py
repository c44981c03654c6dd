"""DataFrame -> DataFrame operators on change records, inserts, windows and tables.

* ``records``: copy removal, envelope decoding, the insert stream, validation
  and quarantine, message encoding.
* ``sales``: daily, hourly, per-customer and per-channel summaries, top-k,
  sketches, heavy hitters, the forecast.
* ``windows``: sliding event-time windows and the replay of a streaming
  watermark (late drops, per-batch updates).
* ``trailing``: trailing totals at an instant and per-minute histories.
* ``mirror``: tables rebuilt from snapshots and logs, change histories.
* ``capture``: change envelopes from rows, events from two snapshots, routing.
* ``logs``: compaction, retention, partition health, daily activity.
* ``customers``: sessions, cohorts, scores, expected orders, orders with their customer.
* ``recovery``: repair of quarantined order records.
* ``quality``: referential checks, shared emails, redeliveries.
"""
