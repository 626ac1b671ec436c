"""Patient registry analysis: profiling, cohorts, grouped statistics, slices and a study snapshot."""
