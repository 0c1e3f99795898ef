"""Lazy DataFrame operators. None of them reads files, collects or calls an action."""
