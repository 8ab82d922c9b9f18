"""Entry point for ``python -m matchflow`` and ``spark-submit``."""

from matchflow.cli import main

main()
