"""Entry point for ``python -m tillbook`` and for ``spark-submit``."""

from tillbook.cli import main

main()
