"""Entry point for ``python -m pollferry`` and for ``spark-submit``."""

from pollferry.cli import main

if __name__ == "__main__":
    main()
