"""CLI entry point for ``python -m starfold`` and ``spark-submit``."""

from starfold.cli import main

main()
