"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with its own DataFrame interface; ``queries``
applies them to whole tables. Nothing outside this package imports it.
"""
