"""Sources and sinks. Every location is a path or URI on a Hadoop-compatible file system."""
