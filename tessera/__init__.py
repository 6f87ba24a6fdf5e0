"""tessera: text, link, graph, stream, wide-table and model jobs as Spark DataFrame plans.

Subpackages:

- ``functions``: column expressions shared by batch and streaming code (tokenizers, trim, ordering helpers).
- ``sources``: readers and writers for the line-oriented inputs (text, key/value, adjacency and CSV vector lines).
- ``operators``: DataFrame-in, DataFrame-out operators (word counts, top-N, link analysis, graph loops,
  sketches, wide tables, models).
- ``streaming``: Structured Streaming versions of the word counters, the top-N ranker and the cell upsert.
- ``plans``: ready-made jobs that read a folder of Parquet tables and run one operator chain end to end.
"""

__version__ = "0.1.0"
