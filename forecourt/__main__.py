"""Entry point for ``python -m forecourt`` and ``spark-submit forecourt/__main__.py``."""

from forecourt.cli import main

main()
