"""paddock: motor-racing results analytics on Spark DataFrames.

The package turns raw race-archive tables (results with revisions, pit stops,
a live lap-timing feed, standings, qualifying) into typed DataFrames and
builds the race reports and season statistics on Spark's built-in operators.

Layout:
    sources/    declared table schemas, readers and CSV import/export
    functions/  column expressions: duration and lap-time parsing, ages, codes
    operators/  generic DataFrame operators (top per group, paired extremes, ...)
    plans/      the analyses, one function per result, plus `jobs` entry points
    streaming/  Structured Streaming jobs over the live timing feed
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
