"""Entry point for ``python -m namebridge`` and ``spark-submit``."""

from namebridge.cli import main

main()
