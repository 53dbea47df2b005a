"""DataFrame-to-DataFrame operators: topic, landing zone, keyed table, source, staff."""
