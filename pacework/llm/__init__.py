"""Operators that prepare text, vectors and chats for language-model training."""
