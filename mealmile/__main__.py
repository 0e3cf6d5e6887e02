"""Entry point for `python -m mealmile` and for spark-submit."""

from mealmile.cli import main

main()
