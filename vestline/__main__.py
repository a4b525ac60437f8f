"""Entry point for ``python -m vestline`` and ``spark-submit``."""

from vestline.cli import main

main()
