"""Main-text extraction for web pages. The ``extraction`` module is the entry point."""
