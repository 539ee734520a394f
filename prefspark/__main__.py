"""CLI entry point for ``python -m prefspark`` and ``spark-submit``."""

from prefspark.cli import main

main()
