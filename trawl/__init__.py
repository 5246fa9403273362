"""trawl: crawl-frontier maintenance and page enrichment as Spark jobs.

Sub-packages:

- ``sources``: declared table schemas, readers and snapshot stores.
- ``functions``: column expressions (URL, text rules) and the per-page parser.
- ``operators``: DataFrame -> DataFrame transformations (frontier, URLs,
  discovery, content, keywords, languages, contacts, documents, status).
- ``plans``: whole jobs over a folder of tables, one per report or step.
- ``streaming``: Structured Streaming versions of the status and page jobs.
"""

__version__ = "0.1.0"
