"""Multi-step jobs: nightly maintenance, rollup-backed reads and the named reports."""
