"""Tests for the text operators. All texts, labels, pages and chats are synthetic."""
