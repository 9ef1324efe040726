"""CLI entry point: ``python -m starfold.llm JOB --data DIR [--output DIR] [--SETTING VALUE ...]``."""

from starfold.cli import main
from starfold.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
