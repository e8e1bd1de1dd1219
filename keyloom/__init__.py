"""keyloom: keyed event-log analytics on Spark DataFrames.

The library reads landed message-broker topics (key, value, topic, partition,
offset, timestamp), turns changelogs into tables, keeps counts and balances,
enriches facts from a changing lookup table and loads JSON feeds into
document tables by id.  Every operator is a DataFrame -> DataFrame function,
so the same code runs on stored tables and, where noted, on live streams.

Layout:

* ``keyloom.sources``    -- topic envelopes, landing folders, topic and document sinks
* ``keyloom.functions``  -- column expressions: JSON typing, tokens, instants
* ``keyloom.operators``  -- record filters, tables, aggregates, ordered scans, joins
* ``keyloom.plans``      -- the batch jobs built from those operators
* ``keyloom.streaming``  -- the same jobs as resumable Structured Streaming queries
"""

__version__ = "0.1.0"
