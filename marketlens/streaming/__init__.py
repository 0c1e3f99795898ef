"""Structured Streaming jobs keeping monthly demand, revenue, payment mix and delivery
figures current while table rows arrive as files."""
