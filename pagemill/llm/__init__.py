"""Operators that turn raw text, chats and vectors into training data.

Each module holds one operator; ``queries`` applies them to whole tables."""
