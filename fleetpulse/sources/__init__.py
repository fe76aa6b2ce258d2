"""Table loading, trip-log readers, detector bundles and sinks."""
