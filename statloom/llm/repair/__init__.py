"""Detect structural errors in conversations and find the minimum-cost edits that repair them."""

from statloom.llm.repair.conversations import repair_conversations
from statloom.llm.repair.report import repair_report

__all__ = ["repair_conversations", "repair_report"]
