"""Entry point for ``python -m lotlens`` and ``spark-submit``."""

from lotlens.cli import main

main()
