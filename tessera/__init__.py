"""tessera: Spark jobs that ingest, archive, load and serve a feed of JSON pin records.

The feed carries social-media "pins" (image or video posts). The jobs validate posted
records, publish them to a topic, stream the topic into an append table and an archive of
JSON Lines objects, load archived objects into a keyed wide-column table where the latest
write wins, read and change that table by row and by cell, and purge input once it is
stored. Every job is a DataFrame or Structured Streaming plan.
"""

__all__ = ["schema"]
