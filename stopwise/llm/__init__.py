"""Text corpus preprocessing for model training: cleaning, deduplication, tokenisation and packing.

Nothing else in Stopwise depends on this subpackage. Its operators take and return DataFrames, and
``stopwise.llm.queries`` applies each of them to a folder of corpus tables.
"""

from stopwise.session import ship_to_executors

ship_to_executors(__name__)
