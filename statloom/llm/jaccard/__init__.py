"""Corpus self-join on the Jaccard similarity of word shingles."""

from statloom.llm.jaccard.forest import Forest
from statloom.llm.jaccard.join import near_duplicates
from statloom.llm.jaccard.verification import Similarity

__all__ = ["Forest", "Similarity", "near_duplicates"]
