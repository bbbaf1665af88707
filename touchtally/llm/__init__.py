"""Text corpus preparation for model training: filtering, deduplication, mixing and tokenisation.

Nothing else in the library imports this subpackage. It requires the project's ``llm`` extra.
"""

from touchtally.scale import bloom

__all__ = ["bloom"]
