"""Text preprocessing for LLM training: extraction, filtering, deduplication, scoring, mixing and sharding.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Nothing else in the library depends on them.
"""

from fillbook.session import ship_module_to_executors

ship_module_to_executors(__name__)
