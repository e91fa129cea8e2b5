"""Operators that prepare text for language models: deduplication, filtering, scoring, tokens and chats."""
